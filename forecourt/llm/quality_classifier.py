"""Text quality classifier using a sparse rule ensemble over text statistics. Scoring runs entirely in the JVM."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm import text_statistics as stats
from forecourt.llm.frames import with_derived_columns
from forecourt.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from forecourt.sources.folders import materialize


def quality_features(text: Column) -> Column:
    """Return a struct of features computed over the full text. All features are 0 for empty or null text."""

    def build_features(tokens: Column, lines: Column) -> Column:
        n_words, n_lines = F.size(tokens), F.size(lines)
        features = {
            "n_words": n_words.cast("double"),
            "word_length": stats.safe_ratio(stats.word_chars(tokens), n_words),
            "words_per_line": stats.safe_ratio(n_words, n_lines),
            "repeated_word_share": stats.safe_ratio(
                stats.count_duplicates(tokens), n_words
            ),
            "repeated_line_share": stats.safe_ratio(
                stats.count_duplicates(lines), n_lines
            ),
            "symbols_per_word": stats.safe_ratio(
                stats.count_matches(text, stats.SYMBOL_PATTERN), n_words
            ),
            "capitals_per_word": stats.safe_ratio(
                stats.count_matches(text, r"\p{Lu}"), n_words
            ),
            "digits_per_word": stats.safe_ratio(
                stats.count_matches(text, "[0-9]"), n_words
            ),
            "sentence_ends_per_word": stats.safe_ratio(
                stats.count_matches(text, "[.!?]"), n_words
            ),
        }
        return F.struct(*(value.alias(name) for name, value in features.items()))

    tokenized = F.struct(
        stats.words(text).alias("tokens"), stats.non_blank_lines(text).alias("lines")
    )
    return bind(tokenized, lambda bound: build_features(bound.tokens, bound.lines))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> RuleEnsemble:
    """Train on a seeded sample of at most ``max_examples`` rows of ``labels``, joined to ``docs`` by id.

    Labels other than 0 and 1 are ignored, as are those with a null id or no matching document. Rows are deduplicated,
    and a document with both labels contributes to both classes. Training is deterministic for the same input rows.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    valid_labels = valid_labels.join(
        docs.select(F.col(doc_id).alias("id")).distinct(), "id", "left_semi"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "id"), "label"]
    sample = materialize(valid_labels.orderBy(*sort_keys).limit(max_examples))
    examples = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(sample), "id")
        .select("id", "label", quality_features(F.col("text")).alias("features"))
        .distinct()
        .orderBy(*sort_keys, "features")
        .limit(max_examples)
        .select("label", "features.*")
        .toArrow()
    )
    columns = {name: np.array(examples[name], float) for name in examples.column_names}
    targets = columns.pop("label")
    return fit_rule_ensemble(columns, targets, seed=seed)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Uses only the text column, without truncation, and requires no shuffle. Null text is scored as empty text.
    """
    scored = with_derived_columns(
        docs,
        quality_features(F.col(text)),
        lambda features: {"score": model.probability(features)},
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

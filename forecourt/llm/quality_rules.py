"""Quality rules with thresholds calibrated to bound the false rejection rate, using only built-in expressions.

Two base rules are fixed. Each other rule caps a statistic, and a per-stratum ``leniency`` factor scales all the caps.
The factor is selected from a fixed grid by Learn then Test (Angelopoulos et al., 2021) on labelled documents:

1. Starting from the most lenient level, an exact binomial test checks whether each level rejects too many of the
   stratum's good documents. Levels are certified until the first one fails.
2. Fixed-sequence testing needs no correction across levels. A Bonferroni correction is applied across strata.
3. Every certified level satisfies the guarantee, so the one that best separates bad and good documents is selected.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm import text_statistics as stats
from forecourt.llm.frames import (
    with_lookup_columns,
    with_derived_columns,
    null_safe_key,
)
from forecourt.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Grid level r has leniency 2 ** (r / _LEVELS_PER_DOUBLING), ranging from 1/4 to 64.
_LEVELS_PER_DOUBLING = 4
_LOWEST_RUNG, _HIGHEST_RUNG = -8, 24


@dataclass(frozen=True)
class RatioRule:
    """Rule that rejects a document whose ``part / whole`` ratio exceeds ``limit``, at a leniency of 1."""

    part: str
    whole: str
    limit: float

    def severity(self) -> Column:
        """Return the minimum leniency at which a document passes."""
        return stats.safe_ratio(F.col(self.part), F.col(self.whole)) / self.limit


RULES = {
    "symbols": RatioRule("n_symbols", "n_words", 0.1),
    "capitals": RatioRule("n_capitals", "word_chars", 0.2),
    "duplicate_lines": RatioRule("n_dup_lines", "n_lines", 0.3),
    "repeated_words": RatioRule("n_repeat_words", "n_words", 0.25),
    "word_length": RatioRule("word_chars", "n_words", 10.0),
}


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts used by the rules, computed over the full text, and ``base_failed``. Requires no shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` and ``n_dup_lines`` (both
    excluding blank lines), and ``n_repeat_words`` (words in repeated trigrams). Null text gets 0 for every count and
    fails the base rules.
    """
    content = F.col(text)

    def compute_counts(tokenized: Column) -> Column:
        return F.struct(
            F.size(tokenized.tokens).cast("long").alias("n_words"),
            stats.word_chars(tokenized.tokens).alias("word_chars"),
            stats.count_matches(content, stats.SYMBOL_PATTERN).alias("n_symbols"),
            stats.count_duplicates(tokenized.lines).alias("n_dup_lines"),
            stats.words_in_repeated_ngrams(tokenized.tokens).alias("n_repeat_words"),
            stats.count_matches(content, r"\p{Lu}").alias("n_capitals"),
            F.size(tokenized.lines).cast("long").alias("n_lines"),
        )

    def build_columns(counts: Column) -> dict[str, Column]:
        names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_capitals",
            "n_lines",
        )
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
        )
        return {
            **{name: counts[name] for name in names},
            "base_failed": (counts.n_words < MIN_WORDS) | is_repetitive,
        }

    tokenized = F.struct(
        stats.words(content).alias("tokens"),
        stats.non_blank_lines(content).alias("lines"),
    )
    return with_derived_columns(docs, bind(tokenized, compute_counts), build_columns)


def calibrate_rules(
    doc_metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, RatioRule] = RULES,
    stratum: str = "lang",
    doc_id: str = "doc_id",
    label: str = "quality",
) -> DataFrame:
    """Return ``leniency``, ``n_good``, ``n_good_rejected`` and ``p_value`` per ``stratum`` with a certified level.

    With probability ``confidence``, no stratum's rules reject more than ``max_false_rejection`` of its good documents
    that pass the base rules. This requires the labelled documents to be a random sample that was not used to choose
    ``rules``. Labels are not subsampled. Label 1 is good, 0 is bad, and other values are ignored. Documents are
    deduplicated and count as good if any of their labels is 1. Null is treated as its own stratum.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1."
        )
    doc_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.max(label).alias("good"))
    )
    holdout = (
        doc_metrics.filter("NOT base_failed")
        .groupBy(
            F.col(doc_id).alias("id"), null_safe_key(F.col(stratum)).alias("stratum")
        )
        .agg(
            F.max(
                F.array_max(F.array(*(rule.severity() for rule in rules.values())))
            ).alias("severity")
        )
        .join(doc_labels, "id")
    )
    leniency_grid = [
        2 ** (level / _LEVELS_PER_DOUBLING)
        for level in range(_LOWEST_RUNG, _HIGHEST_RUNG + 1)
    ]
    is_good = F.col("good") == 1
    is_rejected = F.col("severity") > F.col("leniency")
    level_counts = materialize(
        holdout.withColumn("leniency", F.explode(F.lit(leniency_grid)))
        .groupBy("stratum", "leniency")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_good_rejected"),
            F.count_if(~is_good & is_rejected).alias("n_bad_rejected"),
        )
    )

    alpha_per_stratum = (1 - confidence) / max(
        1, level_counts.count() // len(leniency_grid)
    )
    leniency_window = Window.partitionBy("stratum").orderBy(F.desc("leniency"))
    net_benefit = F.col("n_bad_rejected") - F.col("n_good_rejected")
    ranking_window = Window.partitionBy("stratum").orderBy(
        net_benefit.desc(), F.desc("leniency")
    )
    return materialize(
        level_counts.withColumn(
            "p_value",
            binomial_p_value(
                F.col("n_good_rejected"), F.col("n_good"), max_false_rejection
            ),
        )
        .withColumn(
            "certified", F.max("p_value").over(leniency_window) <= alpha_per_stratum
        )
        .filter("certified")
        .withColumn("choice", F.row_number().over(ranking_window))
        .filter("choice = 1")
        .select("stratum", "leniency", "n_good", "n_good_rejected", "p_value")
    )


def apply_rules(
    doc_metrics: DataFrame,
    calibration: DataFrame,
    rules: Mapping[str, RatioRule] = RULES,
    stratum: str = "lang",
) -> DataFrame:
    """Add ``kept``, the stratum's ``leniency``, and ``broken_rules`` (the names of the violated calibrated rules).

    A stratum with too few labels to certify any level has a null leniency, and only the base rules apply to it.
    A value equal to its threshold passes.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        violations = F.array_compact(
            F.array(
                *(
                    F.when(rule.severity() > match.leniency, name)
                    for name, rule in rules.items()
                )
            )
        )
        passes_rules = ~F.col("base_failed") & (F.size(violations) == 0)
        return {
            "kept": passes_rules,
            "leniency": match.leniency,
            "broken_rules": violations,
        }

    return with_lookup_columns(
        doc_metrics,
        null_safe_key(F.col(stratum)),
        calibration.select("stratum", "leniency"),
        build_columns,
    )


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact lower-tail binomial p-value, or 1 if ``failures`` is at least the expected count at ``rate``.

    Terms are summed in log space because the first ones underflow when ``trials`` is large.
    """

    def add_term(acc: Column, count: Column) -> Column:
        log_term = (
            acc.term + F.log((trials - count + 1) / count) + math.log(rate / (1 - rate))
        )
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    counts = F.array_remove(F.sequence(F.lit(0), failures), 0)
    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    cdf = F.aggregate(counts, initial, add_term, lambda acc: F.exp(acc.total))
    return F.when(failures < trials * rate, cdf).otherwise(1.0)

"""Language identification with a recurrent network that classifies every byte and pools predictions per document."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import map_slices, encode_utf8
from forecourt.llm.byte_gru import ByteGru, split_into_windows, train
from forecourt.llm.frames import with_derived_columns
from forecourt.operators.joins import lookup
from forecourt.shipping import register_module_by_value
from forecourt.sources.folders import materialize

register_module_by_value(__name__)

UNDETERMINED = "und"

# Windows per inference batch, sized so that each time step's arrays fit in the CPU cache.
_LANES = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: its language labels, classifier network and context window size in bytes."""

    languages: tuple[str, ...]
    network: ByteGru | None
    window: int

    def pool(self, texts: pa.Array) -> pa.Array:
        """Return each text's language probabilities, averaged over all its bytes."""
        windows, first_window_indices = split_into_windows(
            texts.to_pylist(), self.window
        )
        window_sums = np.concatenate(
            [probs.sum(axis=0).T for probs in self._label(windows)]
        )
        text_sums = np.add.reduceat(window_sums, first_window_indices, dtype=np.float64)
        pooled = text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 0.5)
        return pa.ListArray.from_arrays(
            np.arange(0, pooled.size + 1, pooled.shape[1]), pooled.ravel()
        )

    def segment(self, texts: pa.Array) -> pa.Array:
        """Split each text into spans of consecutive bytes with the same predicted language."""
        texts = texts.to_pylist()
        windows, first_window_indices = split_into_windows(texts, self.window)
        predictions = np.concatenate(
            [probs.argmax(axis=1).T.ravel() for probs in self._label(windows)]
        )
        spans = []
        for text, offset in zip(texts, first_window_indices * self.window):
            labels = predictions[offset : offset + len(text)]
            bounds = pairwise([*np.flatnonzero(np.diff(labels, prepend=-1)), len(text)])
            spans.append(
                [
                    (start, stop - start, self.languages[labels[start]])
                    for start, stop in bounds
                ]
            )
        return pa.array(
            spans,
            pa.list_(
                pa.struct(
                    {"start": pa.int32(), "length": pa.int32(), "lang": pa.string()}
                )
            ),
        )

    def _label(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self.network.label(windows[start : start + _LANES])
            for start in range(0, len(windows), _LANES)
        )


def train_language_model(
    docs: DataFrame,
    max_windows: int = 24_000,
    window_size: int = 64,
    hidden_size: int = 12,
    steps_per_language: int = 80,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on at most ``max_windows`` windows of ``window_size`` bytes, sampled at random offsets in labelled texts.

    The sample is balanced across languages. Rows with a null language or no letters are skipped, and duplicate
    texts count once. If no usable rows remain, the model has no languages. Training is deterministic.
    The default ``hidden_size`` suits a handful of languages; increase it for dozens.
    """
    labelled = docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).dropna(subset="lang")
    lang_counts = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("n_docs"))
    )
    # Expected windows per document, converted to an integer by seeded stochastic rounding.
    windows_per_doc = max_windows / max(lang_counts.count(), 1) / F.col("n_docs")
    n_windows = F.floor(windows_per_doc + F.col("draw") / 2.0**64 + 0.5)
    texts = labelled.filter(_has_letter(F.col("text"))).select(
        "lang",
        encode_utf8(F.col("text")).alias("bytes"),
        F.xxhash64(F.lit(seed), "text").alias("draw"),
    )
    sample_index = F.explode(F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)))
    sample_hash = F.xxhash64("draw", "pick")
    start = F.pmod(
        sample_hash, F.greatest(F.length("bytes") - (window_size - 1), F.lit(1))
    ).cast("int")
    sample = (
        lookup(texts, lang_counts, ["lang"])
        .withColumn("pick", sample_index)
        .select(
            sample_hash.alias("pick"),
            "lang",
            F.substring("bytes", start + 1, window_size).alias("bytes"),
        )
        .distinct()
        .orderBy("pick", "lang", "bytes")
        .limit(max_windows)
        .collect()
    )
    if not sample:
        return LanguageModel((), None, window_size)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    windows, _ = split_into_windows([row.bytes for row in sample], window_size)
    network = train(
        windows, labels, hidden_size, steps_per_language * len(languages), seed
    )
    return LanguageModel(tuple(languages), network, window_size)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and ``lang_shares``, a map of language to probability.

    Reads only the text column, processing the full text in consecutive windows. No shuffle is needed.
    A text that is null or has no letters gets ``und`` with score 0 and null ``lang_shares``, as does every text if
    the model has no languages. Ties go to the language that sorts first.
    """
    languages = F.lit(list(model.languages)).cast("array<string>")
    pooled = F.lit(None).cast("array<double>")
    if model.languages:
        pooled = F.when(
            _has_letter(F.col(text_col)),
            map_slices(model.pool, encode_utf8(F.col(text_col)), "array<double>"),
        )

    def build_output_columns(probs: Column) -> dict[str, Column]:
        predicted_lang = F.get(
            languages, F.array_position(probs, F.array_max(probs)).cast("int") - 1
        )
        return {
            "lang_pred": F.coalesce(predicted_lang, F.lit(UNDETERMINED)),
            "score": F.coalesce(F.array_max(probs), F.lit(0.0)),
            "lang_shares": F.map_from_arrays(languages, probs),
        }

    return with_derived_columns(docs, pooled, build_output_columns)


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Segment a text by language, returning the zero-based ``start``, ``length`` and ``lang`` of each byte span.

    Returns no spans if the text is null or empty, or if the model has no languages.
    """
    schema = "array<struct<start: int, length: int, lang: string>>"
    return (
        map_slices(model.segment, encode_utf8(text), schema)
        if model.languages
        else F.array().cast(schema)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")

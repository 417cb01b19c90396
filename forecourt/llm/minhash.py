"""Column expressions for shingle sets and their MinHash sketches.

Sketches use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash range is split
into bins, and each bin keeps its minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forecourt.llm.batches import map_slices, encode_utf8
from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words yields a single shingle. A text that is null or has no words yields none.
    """
    return map_slices(
        partial(_compute_shingle_sets, shingle_words=shingle_words),
        encode_utf8(text),
        "array<bigint>",
    )


def sketch(text: Column, shingle_words: int, bands: int, band_rows: int) -> Column:
    """Return a struct of the shingle set's size ``n_shingles``, 128-bit ``digest`` and per-band LSH ``buckets``."""
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, bands=bands, band_rows=band_rows
    )
    return map_slices(
        sketch_fn,
        encode_utf8(text),
        "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct hashes of a text's shingles in ascending order."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.sort(
        _hash_sequences(
            [word_hashes[i : len(words) - width + i + 1] for i in range(width)]
        )
    )
    return shingles[_differs_from_previous(shingles)]


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one MinHash signature per set of hashes. Each set must be sorted in ascending order.

    The fraction of bins in which two signatures agree approximates the Jaccard similarity of their sets.
    """
    # Each bin probes the others in its own pseudorandom order, which is the same for all sets.
    probe_order = _mix_bits(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    signatures = np.zeros((len(shingle_sets), n_bins), np.uint64)
    for signature, hashes in zip(signatures, shingle_sets):
        bins = ((hashes >> 32) * n_bins >> 32).astype(np.intp)
        is_bin_min = _differs_from_previous(bins)
        filled_bins = bins[is_bin_min]
        signature[filled_bins] = hashes[is_bin_min]
        if 0 < len(filled_bins) < n_bins:
            empty_bins = np.delete(np.arange(n_bins), filled_bins)
            signature[empty_bins] = signature[
                filled_bins[probe_order[empty_bins][:, filled_bins].argmin(axis=1)]
            ]
    return signatures


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingle_sets = [hash_shingles(text, shingle_words) for text in texts.to_pylist()]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, shingle_sets)]),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _compute_sketches(
    texts: pa.Array, shingle_words: int, bands: int, band_rows: int
) -> pa.Array:
    shingle_sets = [hash_shingles(text, shingle_words) for text in texts.to_pylist()]
    banded = compute_signatures(shingle_sets, bands * band_rows).reshape(
        len(shingle_sets), band_rows, bands
    )
    buckets = _hash_sequences(
        [np.arange(bands, dtype=np.uint64), *banded.swapaxes(0, 1)]
    ).view(np.int64)
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(
            [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets], pa.binary()
        ),
        "buckets": pa.ListArray.from_arrays(
            np.arange(0, buckets.size + 1, bands), buckets.ravel()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _hash_sequences(columns: list[np.ndarray]) -> np.ndarray:
    """Hash a batch of equal-length sequences, where ``columns[i]`` holds the i-th element of every sequence."""
    state = np.uint64(0)
    for column in columns:
        state = _mix_bits(state ^ column)
    return state


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The increment, shifts and multipliers come from the SplitMix64 generator.
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

"""Helpers for running Python functions as Arrow UDFs over small slices of a column to bound memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

SLICE_SIZE = 1 << 20


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply a function to a binary or array column, about ``SLICE_SIZE`` bytes or elements at a time.

    Values are never split, so a slice exceeds that size by at most one value.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))

    return F.arrow_udf(apply_to_slices, return_type)(values)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // SLICE_SIZE, prepend=-1)
    ).tolist()
    return (
        values[start:stop] for start, stop in pairwise([*slice_starts, len(values)])
    )

"""Context manager for scoped DataFrame caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Cached blocks lost to an executor failure are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

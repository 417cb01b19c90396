"""Array column helpers that run in at most O(n log n) time per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BINARY_SEARCH_STEPS = f"array{tuple(1 << bit for bit in reversed(range(31)))}"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_leading(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching ``predicate`` by binary search. Matches must come first, and null must not match."""

    def advance(acc: Column, step: Column) -> Column:
        candidate = acc.bitwiseOR(step)
        return F.when(
            predicate(F.try_element_at(items, candidate)), candidate
        ).otherwise(acc)

    n_steps = F.length(F.bin(F.size(items)))
    return F.aggregate(
        F.slice(F.expr(_BINARY_SEARCH_STEPS), -n_steps, n_steps), F.lit(0), advance
    )


def build_hash_index(items: Column, field: str) -> Column:
    """Build an index for ``lookup_positions`` by bucketing the positions of an array's structs on the hash of ``field``.

    Both functions reference ``items`` once per element, so it must be a plain column or a value from ``bind``.
    """
    n_buckets = F.array_size(items) + 1

    def build_entry(item: Column, position: Column) -> Column:
        entry = F.struct(
            F.pmod(F.hash(item[field]), n_buckets).alias("bucket"),
            position.alias("position"),
        )
        return F.when(item[field].isNotNull(), entry)

    def group_by_bucket(entries: Column) -> Column:
        def get_bucket_starts(offset: Column) -> Column:
            prev_bucket = F.coalesce(F.get(entries, offset - 1).bucket, F.lit(-1))
            return F.array_repeat(
                offset,
                F.coalesce(F.get(entries, offset).bucket, n_buckets) - prev_bucket,
            )

        def slice_bucket(start: Column, stop: Column) -> Column:
            return F.slice(entries, start + 1, stop - start).position

        starts = F.flatten(
            F.transform(F.sequence(F.lit(0), F.array_size(entries)), get_bucket_starts)
        )
        return bind(
            starts,
            lambda offsets: F.zip_with(
                F.slice(offsets, 1, n_buckets),
                F.slice(offsets, 2, n_buckets),
                slice_bucket,
            ),
        )

    return bind(
        F.sort_array(F.array_compact(F.transform(items, build_entry))), group_by_bucket
    )


def lookup_positions(value: Column, items: Column, field: str, index: Column) -> Column:
    """Return the ascending, zero-based positions of the structs whose ``field`` equals ``value``. Null never matches.

    ``index`` is the bound result of ``build_hash_index``. Hashes are type-dependent, so ``value`` must have the field's type.
    """
    bucket = F.get(index, F.pmod(F.hash(value), F.array_size(index)))
    return F.filter(bucket, lambda position: F.get(items, position)[field] == value)

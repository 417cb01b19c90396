"""Helpers for building small test corpora. All text defined here is synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï 🚗\u00a0x\u2028y",
    "a\x00b\x1c c",
    "\n\nend\n",
    "12 34 !?",
]

# Names that collide with the operators' intermediate columns or need quoting.
CLASHING_NAMES = (
    *(
        "key",
        "_key",
        "MATCH",
        "derived",
        "document",
        "draw",
        "range",
        "stripe",
        "turn",
        "run",
        "arc",
        "count",
    ),
    *(
        "node",
        "group",
        "hash",
        "lines",
        "id",
        "value",
        "weight",
        "label",
        "features",
        "coded",
        "a.b",
        "with space",
    ),
    "_salt",
)


def documents(spark, texts):
    """Build a ``doc_id`` and ``text`` DataFrame. Plain texts use their zero-based index as ID; tuples supply their own."""
    rows = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(df):
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def assert_clashing_columns_preserved(result) -> None:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    random: Random,
    n_words: int,
    syllables=("ta", "the", "ing", "or", "wh", "en", "st", "ly"),
) -> str:
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(n_words)
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))

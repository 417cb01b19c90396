"""Test every corpus job on empty tables and on tables with nulls, duplicates and column name collisions."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from forecourt.llm import jobs
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_clashing_columns,
)
from tests.support import make_df

TEXTS = [*EDGE_CASE_TEXTS, *(prose(Random(i % 4), 70) for i in range(12))]
EDGE_CASE_DOCUMENTS = [
    (i, text, ("xx", None)[i % 2], ("a", "b", None)[i % 3], None)
    for i, text in enumerate(TEXTS)
]
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [*EDGE_CASE_DOCUMENTS, *EDGE_CASE_DOCUMENTS[-1:] * 30, (None,) * 5],
    ),
    "labels": (
        "doc_id BIGINT, quality INT",
        [(i // 2, (0, 1, None)[i % 3]) for i in range(60)] + [(None, 1)],
    ),
    "embeddings": (
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [(0, [1, 2]), (1, [2, 1]), (50, None), (None, [1, 1])] * 2,
    ),
}
PER_DOCUMENT_JOBS = [
    jobs.mix_documents,
    jobs.shard_documents,
    jobs.find_near_duplicates,
    jobs.deduplicate_lines,
    jobs.predict_languages,
    jobs.classify_quality,
    jobs.check_quality_rules,
    jobs.tokenize_documents,
]


@pytest.mark.parametrize("filled", [True, False])
def test_jobs_return_expected_row_counts(strained, tmp_path, filled):
    for name, (schema, rows) in TABLES.items():
        with_clashing_columns(make_df(strained, schema, rows * filled)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    expected = dict.fromkeys(
        PER_DOCUMENT_JOBS, len(TABLES["documents"][1]) * filled
    ) | {jobs.search_embeddings: filled}
    with ThreadPoolExecutor(max_workers=5) as pool:
        row_counts = pool.map(
            lambda job: job(strained, str(tmp_path)).toArrow().num_rows, expected
        )
    assert dict(zip(expected, row_counts)) == expected

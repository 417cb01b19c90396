from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, prose, with_clashing_columns
from tests.support import make_df

RANDOM = Random(0)
FOOTER = "the made-up footer that ends these texts"
CLEAN_TEXTS = {doc_id: prose(RANDOM, 150) for doc_id in range(30)} | {
    30: prose(RANDOM, 60_000)
}
DIRTY_TEXTS = {
    40: None,
    41: "",
    42: "12 34 56",
    43: f"{prose(RANDOM, 90)}\n{FOOTER}",
    44: f"{prose(RANDOM, 90)}\n{FOOTER}",
    45: CLEAN_TEXTS[0],
    46: f"{CLEAN_TEXTS[1]} ta",
}


def run(spark, data_dir, rows) -> dict[str, list[dict]]:
    with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))
    return {
        name: pq.read_table(data_dir / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    def make_document(doc_id, text):
        source = "big" if doc_id == 30 else ("a", None)[doc_id % 2]
        return (
            doc_id,
            text,
            None if doc_id == 2 else "xx",
            source,
            len(text) if text else None,
        )

    rows = [make_document(*entry) for entry in (CLEAN_TEXTS | DIRTY_TEXTS).items()]
    return run(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[3], (None, prose(RANDOM, 70), None, None, None)],
    )


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_language_id_drops_documents_with_undetermined_language(stages):
    assert set(ids(stages["language_id"])) == {*CLEAN_TEXTS, 43, 44, 45, 46, None}
    assert {row["lang"] for row in stages["language_id"]} == {"xx"}


def test_line_dedup_keeps_first_occurrence_and_drops_emptied_documents(stages):
    assert ids(stages["language_id"]) - ids(stages["line_dedup"]) == {45: 1}
    texts = {row["doc_id"]: row["text"] for row in stages["line_dedup"]}
    assert all(texts[doc_id] == text for doc_id, text in CLEAN_TEXTS.items())
    assert (texts[43], f"{texts[44]}\n{FOOTER}") == (DIRTY_TEXTS[43], DIRTY_TEXTS[44])
    assert all(
        row["n_chars"] in (None, len(row["text"])) for row in stages["line_dedup"]
    )


def test_near_dedup_keeps_one_document_per_group(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {46: 1, 3: 1}


def test_mixing_upsamples_small_sources_to_their_cap(stages):
    assert ids(stages["mixing"]) == {
        doc_id: 1 if doc_id == 30 else 3 for doc_id in ids(stages["near_dedup"])
    }


def test_tokenization_round_trips_every_mixed_row(stages):
    assert ids(stages["byte_bpe"]) == ids(stages["mixing"])
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"])
        for row in stages["byte_bpe"]
    )


def test_intermediate_stages_return_document_columns(stages):
    assert [tuple(rows[0]) for rows in stages.values()][:-1] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not any(run(spark, tmp_path, []).values())


@pytest.fixture
def run_stages(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on IDs 1 and 2, with each stage applying a SQL expression to the ID."""
    make_df(spark, "doc_id BIGINT", [(1,), (2,)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def make_stage(expression):
        return lambda spark, docs_df, sf_dir: docs_df.selectExpr(
            f"bigint({expression}) AS doc_id"
        )

    def run_stages(resume=False, **expressions):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(sql)) for name, sql in expressions.items()],
        )
        return ids(
            corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "stages"), resume
            ).collect()
        )

    return run_stages


def test_resumes_from_failed_stage_after_write_failure(run_stages):
    with pytest.raises(Exception, match="interrupted"):
        run_stages(first="doc_id * 10", second="raise_error('interrupted')")
    assert run_stages(
        resume=True, first="raise_error('computed again')", second="doc_id + 1"
    ) == {11: 1, 21: 1}


def test_refuses_to_overwrite_existing_or_reuse_stale_outputs(run_stages):
    run_stages(last="doc_id")
    with pytest.raises(FileExistsError):
        run_stages(last="doc_id")
    with pytest.raises(FileExistsError):
        run_stages(resume=True, added="doc_id + 1", last="doc_id")

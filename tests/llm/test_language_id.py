import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.byte_gru import PADDING, ByteGru, split_into_windows
from forecourt.llm.jobs import predict_languages
from forecourt.llm.language_id import (
    identify_languages,
    language_spans,
    train_language_model,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    get_data_folder,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ("sk", "ør", "vik", "en", "fj", "a"),
    "south": ("lu", "mi", "ño", "ta", "en", "a"),
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return prose(Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(1, 21)
    ]
    return make_df(
        spark,
        "text STRING, lang STRING",
        rows + [(None, "ghost"), ("123", "digits"), ("words", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        with_clashing_columns(labelled), max_windows=1000, steps_per_language=30
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, 5, rng))
    )
    windows, _ = split_into_windows([b"abcabd", b"ba", b"dcba"], 6)
    targets = np.array([0, 2, 1])

    def compute_loss():
        target_probs = network.label(windows)[:, targets, np.arange(3)]
        return -np.mean(
            [
                np.log(window_probs[window_probs > 0]).mean()
                for window_probs in target_probs.T
            ]
        )

    for weights, gradient in zip(network, network.gradients(windows, targets)):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        # The padding embedding is frozen.
        perturbation[PADDING:] = 0
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights += perturbation


def test_predictions_use_bidirectional_context():
    network = ByteGru.untrained(2, 4, 5, np.random.default_rng(0))
    middle_probs = network.label(split_into_windows([b"abc", b"xbc", b"abx"], 3)[0])[
        1, 0
    ]
    assert len(set(middle_probs)) == 3


def test_padding_does_not_affect_predictions(model):
    unpadded, padded = (
        model.network.label(split_into_windows([b"vikta"], width)[0])
        for width in (5, 40)
    )
    assert padded[:5] == pytest.approx(unpadded) and not padded[5:].any()


def test_long_text_is_classified_without_truncation(spark, model):
    prefix = generate_language_text("north", 60_000)
    text = f"{prefix} {generate_language_text('south', 200_000)}"
    (row,) = identify_languages(documents(spark, [text]), model).drop("text").collect()
    assert row.lang_pred == "south"
    assert row.lang_shares["north"] == pytest.approx(
        len(prefix.encode()) / len(text.encode()), abs=0.03
    )


def test_spans_cover_text_and_detect_language_boundary(spark, model):
    segments = [
        generate_language_text(language, 40).encode() + b" "
        for language in ("north", "south")
    ]
    docs_df = documents(spark, [b"".join(segments).decode(), None, ""])
    mixed_spans, *empty_spans = (
        spans
        for (spans,) in docs_df.select(language_spans(F.col("text"), model)).collect()
    )
    labels = [span.lang for span in mixed_spans for _ in range(span.length)]
    assert (
        np.mean(
            np.array(labels) == np.repeat(["north", "south"], list(map(len, segments)))
        )
        > 0.9
    )
    assert empty_spans == [[], []]


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    texts = [
        None,
        "",
        " \n",
        "12 🚗 !?",
        (None, generate_language_text("north", 9)),
        (None, generate_language_text("north", 9)),
        (6, "語"),
    ]
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "score", F.lit("old")
    )
    result_df = identify_languages(docs_df, model)
    rows = result_df.collect()
    assert [(row.lang_pred, row.score, row.lang_shares) for row in rows[:4]] == [
        ("und", 0, None)
    ] * 4
    assert (
        rows[4] == rows[5] and rows[4].lang_pred == "north" and 0.9 < rows[4].score <= 1
    )
    assert (
        model.languages == ("north", "south") and rows[6].lang_pred in model.languages
    )
    assert_clashing_columns_preserved(result_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_training_is_partition_independent_and_handles_duplicates(labelled, model):
    repartitioned_model = train_language_model(
        labelled.repartition(5), max_windows=1000, steps_per_language=30
    )
    assert all(map(np.array_equal, model.network, repartitioned_model.network))
    duplicated_data_model = train_language_model(
        labelled.union(labelled), max_windows=50, steps_per_language=1
    )
    assert duplicated_data_model.languages == model.languages


def test_empty_training_set_predicts_undetermined(spark, labelled, model):
    empty_model = train_language_model(labelled.limit(0))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(get_data_folder("sf0.01"), "documents")
    }
    rows = predict_languages(spark, get_data_folder("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

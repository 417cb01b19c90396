from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import check_quality_rules
from forecourt.llm.quality_rules import (
    RatioRule,
    apply_rules,
    binomial_p_value,
    calibrate_rules,
    measure_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import (
    get_data_folder,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
METRICS_SCHEMA = "doc_id BIGINT, lang STRING, noise DOUBLE, whole BIGINT, base_failed BOOLEAN, quality INT"
NOISE_RULE = {"noise": RatioRule("noise", "whole", 1.0)}


def compute_expected_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    random = Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "é🚗",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\u00a0",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(300))) for _ in range(200)
    ]
    unique_words = [f"w{i}" for i in range(45)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        " ".join(unique_words + unique_words[:15]),
        " ".join(unique_words + unique_words[:16]),
    ]
    texts += [prose(random, 200_000), "a " * 200_000]
    metrics = measure_quality(documents(spark, texts)).drop("text")
    assert collect_sorted_rows(metrics, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_binomial_p_values_are_exact_when_leading_terms_underflow(spark):
    cases = [(0, 1), (0, 90), (3, 200), (950, 20_000)]
    df = make_df(spark, "failures BIGINT, trials BIGINT", [*cases, (0, 0), (10, 200)])
    exact_p_values = [
        Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    p_values = [
        p
        for (p,) in df.select(
            binomial_p_value(F.col("failures"), F.col("trials"), 0.05)
        ).collect()
    ]
    assert p_values == pytest.approx([*map(float, exact_p_values), 1, 1], rel=1e-9)


def test_bounds_false_rejection_rate_per_stratum_even_if_stricter_cutoffs_improve_accuracy(
    strained,
):
    random = Random(0)
    # Noise in good documents is exponentially distributed, so cutoff c has a false rejection rate of exp(-c / scale).
    scales = {None: 1.0, **{f"s{i}": 0.2 + i / 10 for i in range(25)}}
    samples = [(lang, is_good) for lang in scales for is_good in [1] * 400 + [0] * 800]
    rows = [
        (
            doc_id,
            lang,
            random.expovariate(1 / scales[lang]) * (1 if is_good else 3),
            1,
            False,
            is_good,
        )
        for doc_id, (lang, is_good) in enumerate(samples)
    ]
    metrics = make_df(strained, METRICS_SCHEMA, rows)
    calibration = calibrate_rules(metrics, metrics, rules=NOISE_RULE).collect()
    false_rejection_rates = [
        np.exp(-row.leniency / scales[row.stratum.value]) for row in calibration
    ]
    assert (
        len(false_rejection_rates) == len(scales)
        and max(false_rejection_rates) <= 0.05
        and np.median(false_rejection_rates) > 0.005
    )
    assert max(row.p_value for row in calibration) <= 0.05 / len(scales)


def test_stratum_with_too_few_labels_falls_back_to_base_rules(spark):
    rows = [(doc_id, "many", 0.1, 1, False, 1) for doc_id in range(100)] + [
        (100, "many", 4.0, 1, False, 0)
    ]
    rows += [(200, "few", 0.1, 1, False, 1)] * 100 + [
        (201, "few", 4.0, 1, False, 0),
        (202, "few", 0.0, 0, True, 1),
    ]
    rows += [(None, "many", 9.0, 1, False, 1), (300, "none", 9.0, 1, False, None)]
    metrics = with_clashing_columns(make_df(spark, METRICS_SCHEMA, rows))
    result = apply_rules(
        metrics, calibrate_rules(metrics, metrics, rules=NOISE_RULE), NOISE_RULE
    )
    assert {
        row.doc_id: row.broken_rules for row in result.filter("NOT kept").collect()
    } == {
        100: ["noise"],
        None: ["noise"],
        202: [],
    }
    assert dict(result.select("lang", "leniency").collect()) == {
        "many": 2**1.75,
        "few": None,
        "none": None,
    }
    assert_clashing_columns_preserved(result)


def test_handles_no_documents_or_labels(spark):
    empty_labels = make_df(spark, "doc_id BIGINT, quality INT", [])
    for texts, expected in (
        ([], []),
        ([None, prose(Random(0), 80)], [(0, False), (1, True)]),
    ):
        metrics = measure_quality(
            with_clashing_columns(documents(spark, texts)).withColumn(
                "lang", F.lit("en")
            )
        )
        assert (
            collect_sorted_rows(
                apply_rules(metrics, calibrate_rules(metrics, empty_labels)),
                "doc_id",
                "kept",
            )
            == expected
        )


def test_job_rejects_bad_documents_and_keeps_good_ones_without_python_udfs(spark):
    data_dir = get_data_folder("sf0.1")
    result = check_quality_rules(spark, data_dir)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    passed_base_rules = [row for row in result.collect() if not row.base_failed]
    bad_pass_rate, good_pass_rate = (
        np.mean(
            [
                row.kept
                for row in passed_base_rules
                if true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert bad_pass_rate < 0.05 and good_pass_rate > 0.98
    assert "Python" not in get_physical_plan(result)

from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from forecourt.llm.jobs import deduplicate_lines
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.suffix_array import (
    build_lcp_array,
    find_longest_previous_matches,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

RANDOM = Random(0)
SEQUENCES = [
    RANDOM.choices([1, 1, 1, 2, -3], k=RANDOM.randint(1, 14)) for _ in range(25)
]
SEQUENCES += [[7] * 23, [7] * 8, [8, 9] * 6, [8, 9] * 6, [4], []]
SUFFIXES = sorted(
    (symbols[offset:], seq_id, offset)
    for seq_id, symbols in enumerate(SEQUENCES)
    for offset in range(len(symbols))
)


@pytest.fixture(scope="module")
def sequences(spark):
    return make_df(
        spark, "sequence BIGINT, symbols ARRAY<BIGINT>", list(enumerate(SEQUENCES))
    )


def deduplicate_lines_brute_force(
    texts: list[str | None], min_chars: int, min_count: int = 10
) -> list[tuple[int, str | None, int]]:
    """Deduplicate lines by comparing each line-level suffix with all earlier suffixes."""
    line_counts = Counter(line for text in texts for line in (text or "").split("\n"))
    suffixes_by_first_line, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if words(line)
        ], set()
        for start in range(len(nonblank_indices)):
            suffix = [lines[i] for i in nonblank_indices[start:]]
            candidates = suffixes_by_first_line.setdefault(suffix[0], [])
            run = max(
                (commonprefix([suffix, candidate]) for candidate in candidates),
                key=len,
                default=[],
            )
            if run and (
                sum(map(len, run)) >= min_chars
                or max(map(line_counts.get, run)) >= min_count
            ):
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + len(run) - 1] + 1,
                    )
                )
            candidates.append(suffix)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, text and deduplicated_text, len(removed_indices)))
    return results


def test_suffix_and_lcp_arrays_match_naive_sort(sequences):
    suffix_array = build_suffix_array(sequences)
    assert collect_sorted_rows(suffix_array, "slot", "sequence", "offset") == [
        (slot, *suffix[1:]) for slot, suffix in enumerate(SUFFIXES)
    ]
    lcp_lengths = (
        len(commonprefix([left[0], right[0]])) for left, right in pairwise(SUFFIXES)
    )
    assert collect_sorted_rows(build_lcp_array(suffix_array)) == [
        (slot, length) for slot, length in enumerate(lcp_lengths, 1) if length
    ]


def test_finds_longest_previous_matches_when_intervals_span_blocks(sequences):
    match_lengths = {
        tuple(pos): max(
            len(commonprefix([symbols, other])) * (other_pos < pos)
            for other, *other_pos in SUFFIXES
        )
        for symbols, *pos in SUFFIXES
    }
    expected = sorted((*pos, length) for pos, length in match_lengths.items() if length)
    assert (
        collect_sorted_rows(find_longest_previous_matches(sequences, block_slots=4))
        == expected
    )


def test_removes_short_line_only_within_longer_repeated_run(spark):
    texts = [
        "a long enough first line\n}\nown",
        "}\nmine\na long enough first line\n\n}\nend",
        "}",
    ]
    result = remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [texts[0], "}\nmine\nend", "}"]
    assert [list(map(tuple, row.removed_runs)) for row in result] == [[], [(2, 4)], []]


def test_removes_isolated_short_line_only_if_frequent(spark):
    texts = [
        f"Home\nfirst {i}\nAd\nsecond {i}\n{'Yes.' if i else 'No.'}" for i in range(10)
    ]
    expected = [
        (0, texts[0]),
        *((i, f"first {i}\nsecond {i}\nYes.") for i in range(1, 10)),
    ]
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, texts)), "doc_id", "text"
        )
        == expected
    )


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    rows = [(1, "one\nYes.")] * 10 + [(2, "two\nYes.")]
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


@pytest.mark.parametrize("min_count", [10, 10_000])
def test_dense_and_skewed_duplicates_match_brute_force(strained, min_count):
    random = Random(1)
    lines = ["footer"] * 6 + [
        "",
        " ",
        "a",
        "bb",
        "é🚗é",
        "a\r",
        "a somewhat longer line",
    ]
    texts = [
        "\n".join(
            random.choice([*lines, f"unique {random.random()}"])
            for _ in range(random.randrange(12))
        )
        for _ in range(120)
    ]
    texts += texts[:5] * 10 + EDGE_CASE_TEXTS * 2
    result = remove_repeated_lines(
        documents(strained, texts), min_chars=9, min_count=min_count
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_lines"
    ) == deduplicate_lines_brute_force(texts, 9, min_count)


def test_handles_null_ids_duplicate_rows_long_texts_and_clashing_columns(spark):
    long_line = "x" * 1_000_000
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (None, long_line),
        (2, f"{long_line}\nown"),
        (2, f"{long_line}\nown"),
        (3, long_text),
        (4, f"new\n{long_text}"),
        (None, None),
    ]
    result = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, None),
        rows[1],
        rows[1],
        rows[3],
        (4, "new"),
        (None, ""),
    ]
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    result = deduplicate_lines(spark, sample_dir)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_lines"
    ) == deduplicate_lines_brute_force(texts, 20)

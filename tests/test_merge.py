from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.merge import detect_changes, upsert
from forecourt.schemas import KEY_COLUMNS, PRICE_FIELDS, PRICE_SCHEMA
from tests.support import NAN, T1, T2, make_df, collect_sorted_rows

SCHEMA = f"{PRICE_SCHEMA}, pos BIGINT"


def make_numbered_df(spark, rows):
    return make_df(spark, SCHEMA, [(*row, pos) for pos, row in enumerate(rows)])


def test_change_requires_different_price_or_timestamp_on_existing_key(spark):
    state_df = make_df(
        spark,
        PRICE_SCHEMA,
        [
            ("dearer", "E10", 150.5, T1),
            ("retimed", "E10", 160.5, T1),
            ("late", "E10", 140.5, T2),
            ("same", "E10", 170.5, T1),
            ("quiet", "E10", 171.5, T1),
            ("back", "E10", 141.5, T1),
            ("007", "E10", 145.5, T1),
            ("unpriced", "E10", None, None),
        ],
    )
    delta = [
        ("dearer", "E10", 155.5, T1),
        ("retimed", "E10", 160.5, T2),
        ("late", "E10", 139.5, T1),
        ("same", "E10", 170.5, T1),
        ("back", "E10", 142.5, T2),
        ("back", "E10", 141.5, T1),
        ("7", "E10", 147.5, T2),
        ("unpriced", "E10", NAN, None),
        (None, "E10", 148.5, T2),
    ]
    delta = drop_missing_keys(make_numbered_df(spark, delta))
    expected_updates = [("dearer", 150.5), ("late", 140.5), ("retimed", 160.5)]
    assert (
        collect_sorted_rows(
            detect_changes(state_df, delta, KEY_COLUMNS, ["pos"]),
            "stationcode",
            "old_price",
        )
        == expected_updates
    )
    with_inserts_df = detect_changes(
        state_df, delta, KEY_COLUMNS, ["pos"], include_inserts=True
    )
    assert collect_sorted_rows(with_inserts_df, "stationcode", "old_price") == [
        ("7", None),
        *expected_updates,
    ]
    assert upsert(state_df, delta, KEY_COLUMNS, ["pos"]).count() == 9


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["7", "007", ""]),
        st.just("E10"),
        st.sampled_from([1.0, 2.0, None]),
        st.sampled_from([T1, None]),
    )
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(old=ROWS, new=ROWS)
def test_upsert_is_idempotent_and_matches_applying_detected_changes(spark, old, new):
    state_df = make_numbered_df(spark, {row[:2]: row for row in old}.values())
    delta_df = make_numbered_df(spark, new).repartition(3)
    expected = set({row[:2]: row for row in old + new}.values())
    upserted_twice_df = upsert(
        upsert(state_df, delta_df, KEY_COLUMNS, ["pos"]), delta_df, KEY_COLUMNS, ["pos"]
    )
    rebuilt_df = upsert(
        state_df,
        detect_changes(state_df, delta_df, KEY_COLUMNS, ["pos"], include_inserts=True),
        KEY_COLUMNS,
        ["pos"],
    )
    for result in (
        collect_sorted_rows(upserted_twice_df, *PRICE_FIELDS),
        collect_sorted_rows(rebuilt_df, *PRICE_FIELDS),
    ):
        assert set(result) == expected and len(result) == len(expected)

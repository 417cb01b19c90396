from itertools import pairwise
from random import Random

import pytest

from forecourt.operators.components import connected_components
from forecourt.operators.neighbours import find_neighbourhoods
from forecourt.plans.geography import (
    local_markets,
    nearby_competitors,
    station_identity_groups,
)
from tests.support import (
    NOON,
    assert_matches_job_sql,
    make_df,
    report,
    collect_sorted_rows,
    write_tables,
)

POINTS_SCHEMA = "id BIGINT, latitude DOUBLE, longitude DOUBLE"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write test tables with stations in dense clusters, at identical coordinates, on the date line and at the pole."""
    rng = Random(0)
    clusters = [
        (-33.8, 151.2, 0.06, 500),
        (-33.83, 151.25, 0.002, 200),
        (-33.76, 151.15, 0, 150),
        (-20, 30, 0.3, 150),
    ]
    points = [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for lat, lon, spread, count in clusters
        for _ in range(count)
    ]
    points += [
        (rng.uniform(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(40)
    ]
    points += [(rng.uniform(89.92, 90), rng.uniform(-180, 180)) for _ in range(40)]
    records = [
        {
            "record_id": index,
            "received_at": NOON,
            "code": str(index),
            "location": {"latitude": lat, "longitude": lon},
        }
        for index, (lat, lon) in enumerate(points)
    ]
    reports = [
        report(1, index, str(index), rng.choice("AAB"), rng.randrange(150, 190))
        for index in range(len(points))
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        station_records=records,
        price_reports=reports,
    )


@pytest.mark.parametrize("job", [nearby_competitors, local_markets])
def test_spatial_jobs_match_all_pairs_comparison_on_dense_data(spark, crowded_dir, job):
    assert_matches_job_sql(job(spark, crowded_dir), job.__name__, crowded_dir)


def test_dense_cluster_does_not_expand_to_all_pairs(spark):
    rng = Random(1)
    points = [
        (index, 10 + rng.random() / 200, 20 + rng.random() / 200)
        for index in range(3000)
    ]
    neighbours_df = find_neighbourhoods(
        make_df(spark, POINTS_SCHEMA, points), radius_km=2
    ).reach
    assert neighbours_df.count() <= 8 * len(points)
    assert collect_sorted_rows(
        neighbours_df.groupBy("id").sum("n_points").drop("id").distinct()
    ) == [(len(points),)]


def test_connected_components_with_small_in_memory_edge_limit(spark):
    rng = Random(2)
    chain = [f"c{number}" for number in rng.sample(range(60), 60)]
    star = [f"s{number}" for number in range(40)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    node_labels = collect_sorted_rows(
        connected_components(
            make_df(spark, "a STRING, b STRING", edges), edges_in_memory=6
        )
    )
    components = {
        frozenset(node for node, label in node_labels if label == component)
        for _, component in node_labels
    }
    assert components == {frozenset(chain), frozenset(["hub", *star]), frozenset("xy")}


def test_stations_are_grouped_transitively_by_id_and_address(spark, tmp_path):
    address_formats = ("{} main st", " {}  MAIN ST")
    chain = [
        (
            f"{step:04d}",
            f"S{step // 2}",
            address_formats[step % 2].format((step + 1) // 2),
        )
        for step in range(2000)
    ]
    singletons = [
        ("blank", "", " "),
        ("also blank", "", ""),
        ("mixed up", "3 main st", "S3"),
    ]
    records = [
        {
            "record_id": index,
            "received_at": NOON,
            "code": code,
            "stationid": stationid,
            "address": address,
        }
        for index, (code, stationid, address) in enumerate(chain + singletons)
    ]
    sites_df = station_identity_groups(
        spark, write_tables(tmp_path, station_records=records)
    )
    assert set(collect_sorted_rows(sites_df, "site_code", "n_codes")) == {
        ("0000", 2000),
        *((code, 1) for code, *_ in singletons),
    }

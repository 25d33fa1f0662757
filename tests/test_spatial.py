"""Compare grid-based searches with all-pairs SQL on dense clusters, chains, the pole and the antimeridian."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from isohyet.operators import medians, spatial
from isohyet.operators.components import connected_components
from isohyet.queries import climate, climate_sql
from isohyet.session import materialize
from tests.support import (
    DAY,
    NAN,
    assert_same_rows,
    make_catalog_df,
    make_fact_df,
    make_df,
    location,
    make_reading,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_world(tmp_path_factory):
    rng = random.Random(7)

    def sample_coordinates(latitude, longitude, spread, count):
        offsets = [
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    coordinates = [
        *[(45.0, 7.0)] * 60,
        *sample_coordinates(45, 7, 0.00002, 15),
        *sample_coordinates(45, 7, 0.01, 40),
        *sample_coordinates(45, 7, 1.5, 40),
        *sample_coordinates(-12, 180, 2, 40),
        *[(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(15)],
        *[(0.0, step * 0.899) for step in range(40)],
        *[(-40 + step * 0.9, 100.0) for step in range(4)],
        *[(NAN, NAN)] * 2,
    ]
    rng.shuffle(coordinates)
    locations = [
        location(f"site_{index}", *point) for index, point in enumerate(coordinates)
    ]
    readings = [
        make_reading(
            site["location_id"], 24 * day_offset, temperature_c=rng.choice(temperatures)
        )
        for site in locations
        for day_offset, temperatures in enumerate(
            [[36, 37], [20], [30, 31, 35, 38], [30, 33, 36], [None, 30, 39.5]]
        )
    ]
    tables = {
        "location_catalog": locations,
        "locations": locations,
        "hourly_observations": readings,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            climate.nearest_locations, climate_sql.NEAREST_LOCATIONS, id="nearest"
        ),
        pytest.param(
            climate.neighbour_check, climate_sql.NEIGHBOUR_CHECK, id="medians"
        ),
        pytest.param(
            climate.regional_heat_events, climate_sql.REGIONAL_HEAT_EVENTS, id="events"
        ),
    ],
)
def test_grid_search_matches_all_pairs_sql(spark, crowded_world, query, statement):
    assert_same_rows(
        collect_rows(query(spark, crowded_world)),
        collect_rows(run_sql(crowded_world, statement)),
    )


@pytest.mark.parametrize("degrees", [0.2, 1.5])
def test_dense_cluster_medians_are_exact_and_subquadratic(monkeypatch, degrees):
    original_chords = medians.chords
    distance_counts = []
    radius = 100 / 6371
    monkeypatch.setattr(
        medians,
        "chords",
        lambda left, right: distance_counts.append(len(left) * len(right))
        or original_chords(left, right),
    )

    def verify_and_count_distances(num_points):
        rng = np.random.default_rng(num_points)
        points = medians.to_unit_vectors(
            *rng.uniform(45 - degrees, 45 + degrees, (2, num_points))
        )
        values = rng.normal(size=num_points).round(2)
        distance_counts.clear()
        counts, middle_values = medians.middle_values_within_radius(
            points, points, values, radius
        )
        for index, in_radius in enumerate(
            original_chords(points[:300], points) <= radius
        ):
            assert (counts[index], *middle_values[index]) == (
                in_radius.sum(),
                *np.sort(values[in_radius])[in_radius.sum() // 2 - 1 :][:3],
            )
        return sum(distance_counts)

    small_cost = verify_and_count_distances(8000)
    large_cost = verify_and_count_distances(16000)
    assert (
        (small_cost, large_cost) == (8000, 16000)
        if degrees < 1
        else large_cost < min(3.2 * small_cost, 16000**2 / 10)
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_neighbour_check_is_independent_of_arrow_batch_size(
    spark, crowded_world, settings, monkeypatch, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    monkeypatch.setattr(medians, "_DISTANCES_AT_ONCE", 2**10)
    result_df = climate.neighbour_check(spark, crowded_world)
    assert (
        "FlatMapGroups" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(run_sql(crowded_world, climate_sql.NEIGHBOUR_CHECK)),
    )


def test_rebatch_flushes_when_batch_and_tile_boundaries_align():
    batches = [
        pa.record_batch({name: [tile, tile] for name in medians.TILE})
        for tile in (1, 2, 2, 3)
    ]
    assert [batch["x"].to_pylist() for batch in medians.rebatch_by_tile(batches)] == [
        [1] * 2,
        [2] * 4,
        [3] * 2,
    ]


def test_neighbour_comparison_handles_duplicate_ids_null_keys_and_empty_input(spark):
    catalog_df = make_catalog_df(
        spark,
        "a",
        "a",
        "b",
        "c",
        location("nowhere", None),
        location("x") | {"location_id": None},
    )
    temperatures = {
        "a": 1.0,
        "b": 2.0,
        "c": 9.0,
        "nowhere": 50.0,
        "unknown": 60.0,
        None: 70.0,
    }
    readings = [
        make_reading(location_id, 0, temperature_c=value)
        for location_id, value in temperatures.items()
    ]
    fact_df = make_fact_df(
        spark,
        [
            *readings,
            *readings,
            *[row | {"timestamp": None} for row in readings],
            make_reading("a", 24),
        ],
    )
    expected = [
        *[("a", 1.0, 3, 2.0, False)] * 2,
        ("b", 2.0, 3, 1.0, False),
        ("c", 9.0, 3, 1.0, True),
    ]
    assert_same_rows(
        collect_rows(spatial.compare_with_neighbours(fact_df, catalog_df)),
        [
            (location_id, reading_date, *metrics)
            for location_id, *metrics in expected
            for reading_date in (DAY, None)
        ],
    )
    assert spatial.compare_with_neighbours(
        make_fact_df(spark, []), catalog_df
    ).isEmpty()


@pytest.mark.parametrize(("gap_km", "events"), [(100.2, 2), (99.9, 1)])
def test_dense_clusters_near_distance_threshold_need_few_bounding_box_pairs(
    spark, monkeypatch, gap_km, events
):
    rng = random.Random(2)
    degrees_per_km = 1 / 111.195
    pair_counts = []
    coordinates = [
        (
            rng.uniform(0, degrees_per_km),
            rng.uniform(0, degrees_per_km) + cluster * (gap_km + 1) * degrees_per_km,
        )
        for cluster in (0, 1)
        for _ in range(2000)
    ]
    locations = [
        location(f"site_{index}", *point) for index, point in enumerate(coordinates)
    ]
    fact_df = make_fact_df(
        spark,
        [
            make_reading(site["location_id"], 0, temperature_c=36.0)
            for site in locations
        ],
    )

    def materialize_and_count_pairs(df):
        materialized_df = materialize(df)
        if "other_box" in df.columns:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(spatial, "materialize", materialize_and_count_pairs)
    assert (
        spatial.detect_regional_heat_events(
            fact_df, make_catalog_df(spark, *locations)
        ).count()
        == events
    )
    assert pair_counts and sum(pair_counts) < 2000


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(1).sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
    ]
    result_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges])
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 1500], 1000
    )
    assert collect_rows(result_df) == sorted(
        (expected | {2001: 2000, 2002: 2000}).items()
    )

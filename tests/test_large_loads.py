"""Tests that loading into a large fact table shuffles only the affected location-days."""

from unittest import mock

from isohyet import schemas
from isohyet.operators import merge
from isohyet.plans.importing import import_tables
from isohyet.plans.load import load_batches
from isohyet.plans.run import start_run
from isohyet.sources import table
from tests.lakes import batch
from tests.support import (
    DAY,
    at,
    make_catalog_df,
    day,
    make_fact_df,
    make_df,
    make_reading,
    collect_rows,
)


def test_unaffected_location_days_bypass_merge(spark, lake, monkeypatch):
    monkeypatch.setattr(table, "ROWS_PER_TASK", 1)
    existing_temps = {
        (site, hour): 0.0 for site in "abcdef" for hour in (1, 23, 24, 30, 50, 80)
    }
    fact_df = make_fact_df(
        spark,
        [
            make_reading(site, hour, temperature_c=value)
            for (site, hour), value in existing_temps.items()
        ],
    )
    import_tables(lake, hourly_observations=fact_df)
    batch_rows = [
        *batch("a", DAY, [22, 25], temperature_c=1.0),
        *batch("d", day(2), [2, 72], temperature_c=2.0),
    ]
    with mock.patch.object(
        merge, "replace_time_ranges", wraps=merge.replace_time_ranges
    ) as replace_spy:
        load_batches(
            start_run(lake, make_catalog_df(spark, *"abcdef")),
            make_df(spark, schemas.silver(), batch_rows),
        )

    merged_keys = [("a", 1), ("a", 23), ("a", 24), ("a", 30), ("d", 50), ("d", 80)]
    assert collect_rows(replace_spy.call_args.args[0], *schemas.OBSERVATION_KEY) == [
        (site, at(hour)) for site, hour in merged_keys
    ]
    expected = {
        key: value
        for key, value in existing_temps.items()
        if key not in [("a", 23), ("a", 24), ("d", 80)]
    }
    expected |= {("a", 22): 1.0, ("a", 25): 1.0, ("d", 50): 2.0, ("d", 120): 2.0}
    assert collect_rows(
        lake.observations.read(), *schemas.OBSERVATION_KEY, "temperature_c"
    ) == [(site, at(hour), value) for (site, hour), value in sorted(expected.items())]
    assert lake.observations.count() == len(expected)


def test_bitmap_collisions_do_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(merge, "_BITMAP_WORDS", 1)
    fact_df = make_fact_df(
        spark,
        [
            make_reading(site, 24 * offset + 23.5)
            for site in "ab"
            for offset in range(40)
        ],
    )
    affected_days = [
        {"location_id": "a", "date": day(offset)} for offset in [0, *range(40)]
    ]
    split_dfs = merge.split_by_day_bitmap(
        fact_df,
        make_df(spark, {"location_id": "string", "date": "date"}, affected_days),
    )
    matched_keys, unmatched_keys = (
        collect_rows(df, *schemas.OBSERVATION_KEY) for df in split_dfs
    )
    assert (
        {site for site, _ in matched_keys},
        {site for site, _ in unmatched_keys},
    ) == ({"a", "b"}, {"b"})
    assert sorted(matched_keys + unmatched_keys) == collect_rows(
        fact_df, *schemas.OBSERVATION_KEY
    )

"""Tests that operators that partition a key's timeline match a single-pass computation per key."""

from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, values
from tillhouse.operators.history import versions
from tillhouse.operators.timeline import (
    as_of_join,
    interval_join,
    with_adjacent_rows,
    with_position,
)

EVENT_SCHEMA = "key string, valid_from timestamp_ntz, city string, amount int"


def generate_events(seed: int) -> list[tuple]:
    """Generate `EVENT_SCHEMA` rows for a rapidly changing key, a slowly changing key and several sparse keys."""
    rng = Random(seed)
    key_specs = {
        "restless": (150, ["A", "B", None]),
        "settled": (100, ["A"] * 30 + ["B"]),
        None: (5, [None]),
    }
    key_specs |= {f"rare {count}": (count, ["A", "A", "B"]) for count in range(1, 12)}
    return sort_rows(
        (
            key,
            datetime(2024, 1, 25) + timedelta(hours=hour),
            rng.choice(cities),
            rng.randrange(100),
        )
        for key, (count, cities) in key_specs.items()
        for hour in rng.sample(range(24 * 20), count)
    )


def group_by_key(events: list[tuple]) -> list[list[tuple]]:
    return [list(rows) for _, rows in groupby(events, itemgetter(0))]


@pytest.mark.parametrize("seed", range(3))
def test_versions_builds_scd2_history(spark, seed):
    events, expected = generate_events(seed), []
    for rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, itemgetter(2))]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run, valid_to in zip(runs, end_times, strict=True):
            expected.append(
                (
                    *run[0],
                    sum(row[3] for row in run),
                    valid_to,
                    run is runs[0],
                    valid_to is None,
                )
            )
    events_df = create_df(spark, EVENT_SCHEMA, events).withColumn(
        "total", F.col("amount")
    )
    result_df = versions(events_df, "key", ["city"], {"total": F.sum})
    assert (
        values(result_df, *events_df.columns, "valid_to", "is_first", "is_current")
        == expected
    )


@pytest.mark.parametrize("seed", range(2))
def test_as_of_and_interval_joins(spark, seed):
    history = generate_events(seed)
    lookups = [row[:2] for row in generate_events(seed + 100) + history[::7] * 2] + [
        ("stranger", datetime(2024, 2, 1))
    ]
    expected = []
    for key, timestamp in lookups:
        candidates = [
            row[1:] for row in history if row[0] == key and row[1] <= timestamp
        ]
        expected.append(
            (key, timestamp, *(candidates[-1] if candidates else (None, None, None)))
        )
    left_df = create_df(spark, "key string, time timestamp_ntz", lookups)
    assert values(
        as_of_join(
            left_df,
            create_df(spark, EVENT_SCHEMA, history),
            ["key"],
            "time",
            "valid_from",
        )
    ) == sort_rows(expected)

    next_start = F.lead("valid_from").over(
        Window.partitionBy("key").orderBy("valid_from")
    )
    intervals_df = create_df(spark, EVENT_SCHEMA, history).withColumn(
        "valid_to", next_start
    )
    joined_df = interval_join(
        left_df, intervals_df, "key", "time", few=2, gridded_keys=1 + 9 * seed
    )
    assert values(joined_df.drop("valid_to")) == sort_rows(expected)


def test_with_position_adds_row_number_and_count_per_key(spark):
    events = generate_events(0)
    expected = [
        (*row, position, len(rows))
        for rows in group_by_key(events)
        for position, row in enumerate(rows, 1)
    ]
    assert (
        values(
            with_position(create_df(spark, EVENT_SCHEMA, events), "key", "valid_from")
        )
        == expected
    )


def test_with_adjacent_rows_crosses_partition_boundaries(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = generate_events(0)
    expected = [
        (*row, previous_row, next_row)
        for rows in group_by_key(events)
        for row, previous_row, next_row in zip(
            rows, [None, *rows[:-1]], [*rows[1:], None], strict=True
        )
    ]
    assert (
        values(
            with_adjacent_rows(
                create_df(spark, EVENT_SCHEMA, events), "key", ["valid_from"]
            )
        )
        == expected
    )

"""Check generic operators against brute force, with and without keys too skewed for one task."""

import random
import threading
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatekit.operators.components import connected_components
from gatekit.operators.intervals import point_in_time_join
from gatekit.operators.joins import lookup
from gatekit.operators.percentiles import exact_percentiles
from gatekit.operators.timeline import Timeline
from gatekit.session import run_concurrently
from gatekit.settings import MAX_GROUP_ROWS
from tests.support import at, create_df, collect_tuples, values

SKEWED_KEYS = ["hot"] * 10 + [None] * 5 + [f"key-{n}" for n in range(15)]


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_plan(request, configure):
    if request.param == "sliced keys":
        configure(
            {
                MAX_GROUP_ROWS.key: 20,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )


def test_timeline_computes_lag_lead_and_preceding_sum(spark, either_plan):
    rng = random.Random(1)
    events = [
        (rng.choice(SKEWED_KEYS), time, rng.randrange(100)) for time in range(300)
    ]
    amount = F.col("amount")
    result_df = (
        Timeline.of(
            create_df(spark, events, "key string, time int, amount int"),
            ["key"],
            ["time"],
        )
        .with_previous(previous=amount)
        .with_next(next=amount)
        .with_earlier(total=(F.sum, amount))
        .rows()
    )
    assert result_df.count() == len(events)
    for key, time, _, previous, following, total in collect_tuples(result_df):
        before = [value for k, t, value in events if k == key and t < time]
        after = [value for k, t, value in events if k == key and t > time]
        assert (previous, total) == (
            (before[-1], sum(before)) if before else (None, None)
        )
        assert following == (after[0] if after else None)


def test_percentiles_match_numpy(spark, either_plan):
    rng = random.Random(2)
    samples = [(rng.choice(SKEWED_KEYS), rng.randrange(200) / 4) for _ in range(400)]
    histogram = [(*sample, count) for sample, count in Counter(samples).items()]
    df = create_df(
        spark, [*histogram, ("hot", None, 9)], "key string, value double, n bigint"
    )
    result = collect_tuples(
        exact_percentiles(df, ["key"], "value", "n", low=0.0, mid=0.5, high=0.9)
    )
    assert len(result) == len(set(SKEWED_KEYS))
    for key, *percentiles in result:
        group = [value for k, value in samples if k == key]
        assert percentiles == pytest.approx(np.quantile(group, [0, 0.5, 0.9]))


def test_point_in_time_join_handles_overlapping_intervals(spark, either_plan):
    rng = random.Random(3)

    def random_timestamp():
        return at(1) + timedelta(
            hours=rng.randrange(200), microseconds=rng.randrange(2)
        )

    intervals = []
    for _ in range(200):
        start = random_timestamp()
        end = rng.choice(
            [None, start, random_timestamp(), *[start + timedelta(hours=2)] * 6]
        )
        intervals.append(
            (rng.choice(SKEWED_KEYS), start, end, rng.choice(["a", "b", None]))
        )
    events = [
        (rng.choice(SKEWED_KEYS), random_timestamp(), event_id)
        for event_id in range(300)
    ]
    result_df = point_in_time_join(
        create_df(spark, events, "key string, time timestamp, number int"),
        create_df(
            spark,
            intervals,
            "key string, valid_from timestamp, valid_to timestamp, label string",
        ),
        *("key", "time", ["number"], "label"),
    )

    assert values(result_df, "number") == list(range(300))
    for key, time, _, label, valid_from in collect_tuples(result_df):
        matches = [
            (start, name)
            for k, start, end, name in intervals
            if k == key
            and key is not None
            and start <= time
            and (end is None or time < end)
        ]
        matches.sort(key=lambda interval: (time - interval[0], interval[1] or ""))
        assert (valid_from, label) == (matches[0] if matches else (None, None))


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(400), 400)
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges,
        (2000, 2000),
        (2001, None),
    ]
    result_df = connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    assert dict(collect_tuples(result_df)) == {
        **dict.fromkeys(range(1, 400), 0),
        **dict.fromkeys([*range(1001, 1300), 1500], 1000),
    }


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_tuples(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_tuples(
        lookup(df, lookup_df, ["key"], "inner", null_matches=True)
    ) == [(None, 2), ("a", 1)]


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_concurrent_actions_do_not_share_job_properties(spark):
    write_barrier = threading.Barrier(2)

    def set_and_get_owner(value):
        spark.sparkContext.setLocalProperty("owner", value)
        write_barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, lambda: set_and_get_owner("a"), lambda: set_and_get_owner("b")
    ) == ["a", "b"]

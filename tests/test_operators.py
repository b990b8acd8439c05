"""Test each operator against a pure Python reference implementation on the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, settings
from tierhouse.layers.watermarks import DailySchedule, times_loaded
from tierhouse.operators.aggregates import (
    exact_percentiles,
    overlap_counts,
    aggregate_grouping_sets,
    with_distinct_count,
)
from tierhouse.operators.components import with_connected_components
from tierhouse.operators.dedup import deduplicate_deliveries, get_latest_records
from tierhouse.operators.hierarchy import subtree_totals
from tierhouse.operators.history import DimensionSpec, as_of_join, diff_snapshots
from tierhouse.operators.joins import lookup, prefix_join, bloom_semi_join
from tierhouse.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
    values_before,
)
from tierhouse.operators.skew import hot_key_condition
from tierhouse.settings import MIN_SLICE_ROWS

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b"]


@pytest.fixture(params=[False, True], ids=["plain", "sliced"])
def sliced(request, spark):
    with settings(spark, {MIN_SLICE_ROWS.key: 2} if request.param else {}):
        yield request.param


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


def test_ordered_scans(spark, sliced, chance):
    rows = [
        (chance.choice(SKEWED_KEYS), ts, chance.choice([None, None, None, ts]))
        for ts in chance.sample(range(90), 90)
    ]
    groups = OrderedGroups.of(
        frame(spark, "key string, at int, value int", rows), ["key"], ["at"]
    )
    assert groups.has_hot_keys == sliced
    expected = []
    for key, ts, value in rows:
        series = sorted((row[1:] for row in rows if row[0] == key))
        preceding = [v for t, v in series if t < ts]
        non_null_before = [v for v in preceding if v is not None]
        non_null_after = [v for t, v in series if t > ts and v is not None]
        nearest = non_null_before[-1] if non_null_before else None, (
            non_null_after[0] if non_null_after else None
        )
        expected.append(
            (key, ts, value, *nearest, sum(non_null_before), preceding[-7:])
        )
    scans = {
        "a": last_before("value"),
        "b": first_after("value"),
        "c": sum_before("value"),
    }
    assert_rows_equal(groups.scan(**scans, d=values_before("value", 7)).rows, expected)


@pytest.mark.usefixtures("sliced")
def test_exact_percentiles(spark, chance):
    rows = [
        (
            chance.choice(SKEWED_KEYS),
            chance.choice([None, 7, chance.randrange(-99, 99)]),
        )
        for _ in range(300)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        expected.append(
            (
                key,
                len(values),
                *(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 99)),
            )
        )
    result_df = exact_percentiles(
        frame(spark, "key string, v int", rows), ["key"], "v", low=1, middle=50, high=99
    )
    assert_rows_equal(result_df, expected)


def test_distinct_counts(spark, sliced, chance):
    rows = [
        (chance.choice([*SKEWED_KEYS, str(i // 9)]), chance.randrange(5), i)
        for i in range(200)
    ]
    df = frame(spark, "key string, file int, n int", rows)
    assert (hot_key_condition(df, ["key"]) is not None) == sliced
    groups = {key: [row for row in rows if row[0] == key] for key, *_ in rows}
    expected = [
        (key, sum(row[2] for row in group), len({row[1] for row in group}))
        for key, group in groups.items()
    ]
    assert_rows_equal(
        with_distinct_count(df, ["key"], "file", total=F.sum("n")), expected
    )


@pytest.mark.usefixtures("sliced")
def test_overlap_counts(spark, chance):
    times = [None, *range(12)]
    rows = [
        (i, chance.choice(SKEWED_KEYS), chance.choice(times), chance.choice(times))
        for i in range(120)
    ]
    intervals = [row for row in rows if None not in row[2:] and row[2] < row[3]]
    expected = [
        (
            *a,
            sum(
                a != b and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
                for b in intervals
            ),
        )
        for a in intervals
    ]
    intervals_df = frame(spark, "id int, key string, start int, stop int", rows)
    assert_rows_equal(
        overlap_counts(intervals_df, ["key"], "id", "start", "stop"), expected
    )


@pytest.mark.usefixtures("sliced")
def test_as_of_join(spark, chance):
    times = [None, *range(20)]
    records = [
        (n, chance.choice(SKEWED_KEYS), chance.choice(times), chance.choice([None, n]))
        for n in range(40)
    ] * 2
    facts = [
        (n, chance.choice([*SKEWED_KEYS, "unknown"]), chance.choice(times))
        for n in range(60)
    ]
    expected = []
    for fact_id, key, day in facts:
        candidates = [
            (ts, n, v)
            for n, k, ts, v in records
            if None not in (key, day, ts) and k == key and ts < day
        ]
        ts, _, value = max(
            candidates, key=lambda record: record[:2], default=(None, None, None)
        )
        expected.append((fact_id, key, day, ts, value))
    changes_df = frame(spark, "record_id int, key string, at int, value int", records)
    facts_df = frame(spark, "id int, key string, day int", facts)
    assert_rows_equal(
        as_of_join(
            facts_df,
            "id",
            F.col("day"),
            changes_df,
            DimensionSpec(["key"], "at", ["value"]),
        ),
        expected,
    )


def test_diff_snapshots_handles_reinserted_keys_and_snapshots_with_only_null_keys(
    spark,
):
    rows = [
        (1, 1, 1, None),
        (2, 1, 2, "a"),
        (3, 1, 2, None),
        (4, None, 3, "x"),
        (5, 1, 4, "b"),
        (6, 1, 5, "B"),
    ]
    snapshots_df = frame(spark, "record_id int, id int, at int, name string", rows)
    expected = [
        (1, 1, "insert", None),
        (3, 1, "delete", None),
        (4, 1, "insert", None),
        (5, 1, "update", "name"),
    ]
    assert_rows_equal(
        diff_snapshots(snapshots_df, DimensionSpec(["id"], "at", ["name"])), expected
    )


def test_connected_components_follow_long_chains_without_matching_across_link_columns(
    spark, chance
):
    ids = chance.sample(range(-50, 150), 200)
    chain = [(ids[n], f"t{n // 2}", f"t{(n + 1) // 2 + 500}") for n in range(120)]
    clique = [(ids[n], "shared", None) for n in range(120, 190)]
    singletons = [(ids[n], None, f"t{n - 190}") for n in range(190, 200)]
    components = [chain, clique, *([row] for row in singletons)]
    expected = [
        (row[0], min(component)[0], len(component))
        for component in components
        for row in component
    ]
    df = frame(spark, "id bigint, tax string, bank string", chain + clique + singletons)
    assert_rows_equal(
        with_connected_components(df, "id", [F.col("tax"), F.col("bank")]).drop(
            "tax", "bank"
        ),
        expected,
    )


@pytest.mark.parametrize("cycle", [0, 2, 7])
def test_subtree_totals_count_each_node_once(spark, chance, cycle):
    parents = {0: None, 1: 1, 2: 999} | {
        3 + n: 3 + (n + 1) % cycle for n in range(cycle)
    }
    for node in range(len(parents), 60):
        parents[node] = node - 1 if node > 40 else chance.randrange(node)
    expected = Counter()
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += start + 1
            node = parents[node]
    nodes_df = frame(
        spark,
        "id int, parent int, weight bigint",
        [(*edge, edge[0] + 1) for edge in parents.items()],
    )
    assert_rows_equal(
        subtree_totals(nodes_df, "id", "parent", ["weight"]), expected.items()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [("all", None, 0)]),
        ([("a", 1)], [("code", "a", 1), ("all", None, 1)]),
        (
            [("a", 1), (None, 1)],
            [("code", "a", 1), ("code", None, 1), ("all", None, 2)],
        ),
    ],
)
def test_grouping_sets_distinguish_null_groups_from_grand_total(spark, rows, expected):
    grouping_sets = {"code": ["code"], "all": []}
    assert_rows_equal(
        aggregate_grouping_sets(
            frame(spark, "code string, n int", rows),
            grouping_sets,
            rows_counted=F.count("n"),
        ),
        expected,
    )


def test_get_latest_records_treats_null_keys_as_distinct(spark):
    rows = [(1, 7, "old"), (2, 7, None), (3, None, "a"), (3, None, "a"), (4, None, "a")]
    df = frame(spark, "record_id int, key int, text string", rows)
    assert_rows_equal(
        get_latest_records(df, ["key"], "record_id"), [rows[1], rows[2], rows[4]]
    )


def test_deduplication_is_null_safe_and_distinguishes_empty_string_from_null(spark):
    rows = [(2, None, "a", 1), (1, None, "b", 9), (1, None, "b", 9), (3, "", "a", 1)]
    df = frame(spark, "record_id int, text string, file string, at int", rows)
    assert_rows_equal(
        deduplicate_deliveries(df, "record_id", "file", "at"),
        [(*rows[1], 3, 2), (*rows[3], 1, 1)],
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = frame(spark, "id int", [(1,), (None,)])
    names_df = frame(spark, "id int, name string", [(1, "a"), (None, "n")])
    assert_rows_equal(lookup(df, names_df, ["id"]), [(1, "a"), (None, None)])
    assert_rows_equal(
        lookup(df, names_df, ["id"], match_nulls=True), [(1, "a"), (None, "n")]
    )


@pytest.mark.parametrize("slots", [1, 16, 1 << 20])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(spark, slots):
    records = [
        (key, f"row {n}") for n, key in enumerate([*range(-300, 300), 3, 3, 4, None])
    ] * 2
    left_df = frame(spark, "`a.b` int, text string", records)
    right_keys = [*range(-150, 600, 3), 3, None]
    right_df = frame(spark, "`a.b` bigint", zip(right_keys))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = bloom_semi_join(left_df, right_df, ["a.b"], slots)
        assert_rows_equal(
            matched_df,
            [
                (key, text)
                for key, text in records
                if key is not None and key in right_keys
            ],
        )
        assert bloom_semi_join(left_df, right_df.limit(0), ["a.b"], slots).isEmpty()


def test_prefix_join(spark):
    paths = ["a/x", "a_old/x", "A/x", "é/y", ""]
    prefixes = ["a", "a/", "a/x/longer", "é/", "%", ""]
    joined_df = prefix_join(
        frame(spark, "p string", zip(paths)),
        "p",
        frame(spark, "s string", zip(prefixes)),
        "s",
    )
    assert_rows_equal(
        joined_df,
        [
            (path, prefix)
            for path in paths
            for prefix in prefixes
            if path.startswith(prefix)
        ],
    )


def test_times_loaded_matches_simulated_loads_across_dst_transition(spark):
    schedule = DailySchedule(date(2025, 3, 7), date(2025, 3, 11))
    runs = schedule.run_times
    assert [run.hour for run in runs] == [11, 11, 10, 10, 10]
    times = [
        run + offset * timedelta.resolution for run in runs for offset in (-1, 0, 1)
    ]
    times += [runs[0] - timedelta(400), runs[-1] + timedelta(400)]
    expected = []
    for landed_at in times:
        for changed_at in (*times, None):
            eligible_runs = [n for n, run in enumerate(runs) if landed_at <= run]
            load_count = sum(
                n == 0 or (changed_at is not None and changed_at > runs[n - 1])
                for n in eligible_runs
            )
            expected.append(
                (
                    landed_at,
                    changed_at,
                    runs[eligible_runs[0]] if eligible_runs else None,
                    load_count,
                )
            )
    df = frame(
        spark,
        "landed timestamp_ntz, changed timestamp_ntz",
        [row[:2] for row in expected],
    )
    assert_rows_equal(times_loaded(df, "landed", "changed", schedule), expected)

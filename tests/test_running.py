"""Test that window measures and joins stay correct and evenly partitioned under key skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tariffloom.operators import running as measures
from tariffloom.operators.joins import (
    BLOOM_FILTER_WORDS,
    prefilter_by_keys,
    salted_join,
)
from tariffloom.operators.running import add_window_measures
from tariffloom.schemas import LONG, STRING, build_schema
from tests.builders import frame
from tests.compare import assert_same_rows, collect_rows, collect_tuples
from tests.sessions import MULTI_PARTITION_SETTINGS, changed_settings

ROW_SCHEMA = build_schema(key=LONG, time=LONG, id=LONG, value=LONG)
HOT_KEY = 5
PARTITIONS = 12


def make_skewed_rows(count: int = 900) -> list[dict]:
    """Generate rows where about half share a key and time, with a long run of null values."""
    rng = random.Random(3)
    rows = []
    for row_id in range(count):
        key = rng.choice([HOT_KEY, rng.choice([None, *range(40)])])
        time = 0 if key == HOT_KEY else rng.randrange(4)
        value = None if 200 < row_id < 700 else rng.choice([None, rng.randint(-9, 9)])
        rows.append({"key": key, "time": time, "id": row_id, "value": value})
    return rng.sample(rows, count)


def expected_running_aggregates(rows: list[dict], keys: list[str]) -> list[dict]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        groups[tuple(row[name] for name in keys)].append(row)

    def get_non_null_values(window_rows):
        return [row["value"] for row in window_rows if row["value"] is not None]

    return [
        row
        | {
            "position": index + 1,
            "so_far": sum(get_non_null_values(group[: index + 1])),
            "overall": (
                sum(get_non_null_values(group)) if get_non_null_values(group) else None
            ),
            "highest": max(get_non_null_values(group[:index]), default=None),
            "before": next(reversed(get_non_null_values(group[:index])), None),
            "after": next(iter(get_non_null_values(group[index + 1 :])), None),
        }
        for group in groups.values()
        for index, row in enumerate(group)
    ]


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    partition_ids = [row["task"] for row in rows]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with changed_settings(
        spark,
        MULTI_PARTITION_SETTINGS | {"spark.sql.shuffle.partitions": str(PARTITIONS)},
    ):
        yield


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "over everything"])
@pytest.mark.parametrize("count", [900, 1, 0])
def test_window_measures_match_brute_force(spark, keys, count):
    rows = make_skewed_rows(count)
    value = F.col("value")
    result = add_window_measures(
        frame(spark, rows, ROW_SCHEMA),
        keys,
        ["time", "id"],
        position=measures.row_number(),
        so_far=measures.cumulative_sum(value),
        overall=measures.partition_sum(value),
        highest=measures.preceding_max(value),
        before=measures.previous_non_null(value),
        after=measures.next_non_null(value),
    )
    assert_same_rows(collect_rows(result), expected_running_aggregates(rows, keys))


def test_hot_key_is_split_across_partitions_despite_tied_times(spark):
    df = frame(spark, make_skewed_rows(), ROW_SCHEMA)
    numbered = add_window_measures(
        df, ["key"], ["time", "id"], position=measures.row_number()
    )
    assert max_partition_share(numbered) < 2 / PARTITIONS


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    facts = frame(spark, make_skewed_rows(), ROW_SCHEMA)
    dimension_rows = [{"key": key, "name": f"n{key}"} for key in (None, *range(30))]
    dimension = frame(spark, dimension_rows, build_schema(key=LONG, name=STRING))

    salted = salted_join(facts, dimension, "key", "id", how, rows_per_lane=10)
    assert collect_tuples(salted) == collect_tuples(facts.join(dimension, "key", how))
    assert max_partition_share(salted) < 3 / PARTITIONS


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(spark):
    df = frame(spark, [], ROW_SCHEMA)
    with pytest.raises(ValueError):
        salted_join(df, df, "key", "id", "full")


@pytest.mark.parametrize(
    ("words", "most_others"),
    [(BLOOM_FILTER_WORDS, 0), (200, 400), (1, 20_000)],
    ids=str,
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, words, most_others):
    df = spark.range(21_000).selectExpr("nullif(id, 0) AS key")
    is_match = F.coalesce(F.col("key") < 1000, F.lit(True))
    filtered = prefilter_by_keys(df, df.filter(is_match), ["key"], words)
    assert filtered.filter(is_match).count() == 1000
    assert filtered.filter(~is_match).count() <= most_others

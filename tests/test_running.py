import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardsieve.operators import skew
from cardsieve.operators.running import (
    WindowFrame,
    SkewAwareWindow,
    max_of,
    min_of,
    previous,
    row_count,
    running,
    sum_of,
)
from cardsieve.operators.skew import (
    GROUP,
    PIECE,
    find_split_points,
    find_hot_keys,
    skew_aware_join,
)
from cardsieve.reports.investigation import accepted_soon_after_flag, spend_in_period
from cardsieve.reports.tuning import compare_clocks, sweep_velocity
from cardsieve.sources.tables import read_transactions
from tests.support import (
    sort_rows,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)

SCHEMA = "key string, time int, id int, value int, member boolean"


def generate_skewed_rows(num_rows: int = 1500) -> list[tuple]:
    """Generate rows with two hot keys (one null), tied times and long runs of null values."""
    rng = random.Random(5)
    keys = ["hot"] * 4 + [None] * 3 + ["", "a", "b"]
    return [
        (
            rng.choice(keys),
            (time := rng.randrange(6)),
            i,
            None if time in (0, 3) else rng.choice([None, rng.randrange(-999, 999)]),
            rng.choice([True] * 8 + [False, None]),
        )
        for i in range(num_rows)
    ]


def compute_brute_force_measures(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, _, row_id, value, is_member in sorted(rows, key=lambda row: row[1:3]):
        if is_member:
            groups[key].append((row_id, value))
    expected = {row[2]: (None,) * 6 for row in rows}
    for group in groups.values():
        for index, (row_id, _) in enumerate(group):
            preceding, cumulative, all_values = (
                [v for _, v in group[:end] if v is not None]
                for end in (index, index + 1, None)
            )
            expected[row_id] = (
                index + 1,
                sum(cumulative) if cumulative else None,
                sum(all_values) if all_values else None,
                max(preceding, default=None),
                min(all_values, default=None),
                preceding[-1] if preceding else None,
            )
    return sort_rows((row_id, *values) for row_id, values in expected.items())


def compute_spark_measures(spark, rows):
    value = col("value")
    measures = {
        "number": row_count(),
        "so_far": sum_of(value),
        "total": sum_of(value, WindowFrame.WHOLE),
        "highest_before": max_of(value, WindowFrame.BEFORE),
        "lowest": min_of(value, WindowFrame.WHOLE),
        "last": previous(value),
    }
    result_df = running(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["time", "id"],
        col("member"),
        **measures,
    )
    return collect_sorted_tuples(result_df, "id", *measures)


def collect_hot_keys(hot_keys_df) -> set:
    return {key for (key,) in collect_sorted_tuples(hot_keys_df, f"{GROUP}.key")}


def test_measures_match_brute_force_without_splits(spark):
    assert compute_spark_measures(
        spark, generate_skewed_rows()
    ) == compute_brute_force_measures(generate_skewed_rows())


def test_measures_match_brute_force_across_hot_key_splits(spark, tiny_pieces):
    split_points = find_split_points(
        spark.createDataFrame(generate_skewed_rows(), SCHEMA), ["key"], ["time", "id"]
    )
    assert collect_hot_keys(split_points.table) >= {"hot", None}
    assert compute_spark_measures(
        spark, generate_skewed_rows()
    ) == compute_brute_force_measures(generate_skewed_rows())


def test_empty_input_returns_no_rows(spark, tiny_pieces):
    assert compute_spark_measures(spark, []) == []


def make_hot_group_with_tied_times(spark, num_rows: int):
    """Build a skewed DataFrame with a constant time, so the hot key can only be split on the tiebreaker."""
    key = when(col("id") % 3 > 0, col("id") % 5000)
    return spark.range(num_rows).withColumns({"key": key, "time": lit(0)})


def test_default_settings_split_hot_key_with_one_third_of_rows(spark):
    df = make_hot_group_with_tied_times(spark, 900_000)
    split_sizes_df = (
        find_split_points(df, ["key"], ["time", "id"])
        .place(df)
        .groupBy("key", PIECE)
        .count()
    )
    assert split_sizes_df.agg(F.max("count")).first()[0] < 900_000 / 10
    assert collect_hot_keys(find_hot_keys(df, ["key"])) == {None}
    assert find_split_points(df.dropna(), ["key"], ["time", "id"]) is None


def test_split_count_scales_with_shuffle_partitions_not_row_count(spark, tiny_pieces):
    max_splits = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for num_rows in (3_000, 3_000_000):
        assert (
            2
            <= find_split_points(
                make_hot_group_with_tied_times(spark, num_rows), ["key"], ["id"]
            ).most_cuts
            <= max_splits
        )


def test_excess_splits_are_merged_without_disabling_skew_handling(spark, monkeypatch):
    monkeypatch.setattr(skew, "_sample_if_skewed", lambda df, keys: df)
    df = make_hot_group_with_tied_times(spark, 30_000)
    max_splits = 12 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        max_splits / 2 <= find_split_points(df, ["key"], ["id"]).most_cuts <= max_splits
    )
    assert max_splits / 2 <= find_hot_keys(df, ["key"]).first()["_pieces"] <= max_splits
    numbered_df = running(df, ["key"], ["id"], number=row_count()).filter(
        col("key").isNull()
    )
    assert numbered_df.filter(col("number") == col("id") / 3 + 1).count() == 10_000


def test_distinct_window_deduplicates_every_hot_key_split(spark, tiny_pieces):
    df = spark.range(3000).select(
        lit("hot").alias("key"), (col("id") % 1000).alias("id")
    )
    numbered_df = SkewAwareWindow(df, ["key"], ["id"], distinct=True).running(
        df, number=row_count()
    )
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (i, i + 1) for i in range(1000)
    ]


@pytest.mark.parametrize(
    ("report", "own_shuffles"),
    [
        (sweep_velocity, 3),
        (compare_clocks, 0),
        (spend_in_period, 0),
        (accepted_soon_after_flag, 0),
    ],
)
def test_chained_windows_do_not_duplicate_subplans(
    spark, awkward_data, tiny_pieces, capsys, report, own_shuffles
):
    """A window over hot keys shuffles the input rows once and the per-split aggregates twice."""
    plan = get_physical_plan(report(read_transactions(spark, awkward_data)), capsys)
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 3 + own_shuffles


def test_codegen_handles_thousands_of_splits(spark, tiny_pieces):
    df = spark.range(200_000).withColumn("key", col("id") * 0)
    with session_setting(spark, "spark.sql.shuffle.partitions", "2000"):
        assert find_split_points(df, ["key"], ["id"]).most_cuts > 4096
        numbered_df = running(df, ["key"], ["id"], number=row_count())
        assert numbered_df.filter(col("number") == col("id") + 1).count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, tiny_pieces, how):
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("", 2), ("unused", 3), (None, 4)], "key string, fact int"
    )
    assert collect_hot_keys(find_hot_keys(df, ["key"])) >= {"hot", None}
    assert collect_sorted_tuples(
        skew_aware_join(df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))

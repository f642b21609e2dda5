"""Query plan tests: predicate pushdown, column pruning, partial aggregation and shared scratch storage."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_rows, write_landing
from wattlake.analytics.consumption import household_hourly_average
from wattlake.analytics.gas import gas_firm_capacity_by_operator, gas_operator_lookup
from wattlake.analytics.markets import bid_delivered_days_wide
from wattlake.analytics.parking import parking_free_average
from wattlake.analytics.wind_yield import country_wind_yield
from wattlake.datasets.gas import READINGS
from wattlake.functions.times import DAY
from wattlake.operators import keys
from wattlake.operators.keys import latest
from wattlake.operators.ordered import Series, with_neighbours
from wattlake.session import materialize, new_scratch_path, task_count
from wattlake.sources.landing import Landing, read_files_recursively
from wattlake.warehouse.store import Dataset, Table, Transaction


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return 90,000 hourly rows, skewed so that one meter holds a third of them."""
    meter = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    return spark.range(90_000).select(
        meter.alias("meter"), F.col("id").alias("hour"), F.rand(1).alias("kwh")
    )


def cluster(**settings):
    """Return a stub SparkSession for a cluster with only two cores allocated so far."""
    context = SimpleNamespace(
        master="yarn",
        defaultParallelism=2,
        applicationId="app",
        getCheckpointDir=lambda: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_filters_are_pushed_down_and_columns_pruned(spark, landing_dirs, plan_of):
    filters = re.search(
        r"PushedFilters: (.*)",
        plan_of(household_hourly_average(spark, landing_dirs["sample"])),
    )[1]
    assert (
        "EqualTo(stdortou,Std)" in filters and "LessThan(read_at,2013-01-01" in filters
    )
    plan = plan_of(gas_firm_capacity_by_operator(spark, landing_dirs["sample"]))
    assert (
        "EqualTo(indicator_name,Firm Technical)" in plan and "itemremarks" not in plan
    )


def test_parking_filters_are_pushed_down(spark, landing_dirs, plan_of):
    df = parking_free_average(
        spark, landing_dirs["awkward"], DAY, end=at("2024-03-31 09:59"), town="aachen"
    )
    assert collect_rows(df) == [("aachen-a", at("2024-03-31"), 4, 2)]
    filters = re.search(r"PushedFilters: (.*)", plan_of(df))[1]
    assert (
        "StringStartsWith(parking_id,aachen)" in filters
        and "LessThan(read_at,2024-03-31" in filters
    )


def test_lookup_writes_only_requested_partitions(spark, landing_dirs, tmp_path):
    day = at("2024-03-25")
    gas_operator_lookup(
        spark, landing_dirs["awkward"], start=day, end=day, target=str(tmp_path)
    )
    assert {part.period for part in Dataset.open(spark, tmp_path).parts(READINGS)} == {
        "2024-03-25"
    }


@pytest.mark.parametrize("listed_values", [0, 10])
def test_download_deduplication_does_not_shuffle_payloads(
    spark, tmp_path, plan_of, monkeypatch, listed_values
):
    monkeypatch.setattr(keys, "MAX_LISTED_VALUES", listed_values)
    downloads = [
        ("feed", "a", "old"),
        ("feed", "b", "only"),
        ("feed", "a", "new"),
        ("other", "b", "foreign"),
    ]
    df = Landing(spark, write_landing(tmp_path, text_files=downloads)).texts("feed")
    assert "hashpartitioning" not in plan_of(df) and sorted(collect_rows(df)) == [
        ("a", "new"),
        ("b", "only"),
    ]


def test_country_wind_yield_uses_partial_aggregation_without_window(
    spark, landing_dirs, plan_of
):
    plan = plan_of(country_wind_yield(spark, landing_dirs["awkward"]))
    assert "partial_sum" in plan and "Window" not in plan


def test_bid_pivot_uses_explicit_values_and_does_not_rescan_bids(spark, landing_dirs):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.pivotMaxValues", "0")
    wide_df = bid_delivered_days_wide(strict_session, landing_dirs["awkward"])
    assert wide_df.columns and not any(
        "auction_bids" in path for path in wide_df.inputFiles()
    )


def test_filename_filter_prunes_files_without_opening_them(spark, tmp_path):
    for name in ("wanted.csv", "other.zip"):
        (tmp_path / name).write_text("content")
    files_df = read_files_recursively(spark, str(tmp_path))
    (tmp_path / "other.zip").unlink()
    assert [
        bytes(row.payload)
        for row in files_df.filter("source not rlike 'zip$'").collect()
    ] == [b"content"]


def test_deduplication_reduces_rows_before_shuffle(skewed, plan_of):
    plan = plan_of(latest(skewed, ["meter"], "hour"))
    assert plan.index("partial_max_by") < plan.index("hashpartitioning(meter")
    plan = plan_of(keys.latest_full_rows(skewed, ["meter"], "hour"))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(meter")


def test_skewed_series_is_split_across_tasks(skewed):
    df = with_neighbours(
        skewed, Series(["meter"], "hour", chunk_size=1000), before={"previous": "kwh"}
    )
    counts_df = (
        materialize(df.withColumn("task", F.spark_partition_id()))
        .filter("meter = 0")
        .groupBy("task")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 30_000 / 3


def test_skewed_partition_is_written_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = session.range(90_000).selectExpr(
        "date'2024-01-01' + int(id = 0) as day", "rand(1) as kwh"
    )
    table = Table("readings", time="day")
    with Transaction(Dataset.scratch(session)) as transaction:
        transaction.append(table, df)
    file_counts = Counter(
        path.split("/")[-2] for path in transaction.result.read(table).inputFiles()
    )
    assert (
        file_counts["period_start=2024-01-01"] > 3
        and file_counts["period_start=2024-01-02"] == 1
    )


def test_scratch_paths_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    session = cluster(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "rows").startswith("hdfs:///shared/wattlake-app/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster(), "rows")


def test_task_count_uses_shuffle_partitions_while_cluster_scales_up():
    assert task_count(cluster(**{"spark.sql.shuffle.partitions": "8000"})) == 8000

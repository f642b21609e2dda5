"""Streaming averages of electricity prices and load for dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattlake.functions.times import time_bucket
from wattlake.session import new_scratch_path
from wattlake.sources.landing import Landing
from wattlake.streaming.sink import create_dataset_writer, run_available_now
from wattlake.warehouse.store import Dataset, Table, Transaction

AVERAGES = Table(
    "live_averages",
    time="window_start",
    grain="month",
    key=("dataset", "area", "window_start"),
)

DATASETS = ("day_ahead_prices", "load")
WINDOW = timedelta(hours=6)


def _aggregate_partial_sums(partial_sums: DataFrame) -> DataFrame:
    totals = partial_sums.groupBy(*AVERAGES.key).agg(
        F.sum("total").alias("total"), F.sum("n_values").alias("n_values")
    )
    return totals.select(
        *AVERAGES.key,
        F.try_divide("total", "n_values").alias("mean_value"),
        "n_values",
        "total"
    )


def _merge_batch(transaction: Transaction, batch: DataFrame) -> None:
    transaction.merge(
        AVERAGES,
        _aggregate_partial_sums(batch),
        lambda existing, new: _aggregate_partial_sums(existing.unionByName(new)),
    )


def update_averages(cells: DataFrame, path: str) -> DataStreamWriter:
    """Maintain six-hour tumbling window averages per dataset and area.

    The target table stores each window's sum and count, so arbitrarily late rows are included
    while the stream itself remains stateless.
    """
    partial_sums = cells.filter(F.col("dataset").isin(*DATASETS)).select(
        "dataset",
        "area",
        time_bucket("ts", WINDOW).alias("window_start"),
        F.col("cell_value").alias("total"),
        F.col("cell_value").isNotNull().cast("bigint").alias("n_values"),
    )
    return create_dataset_writer(partial_sums, path, AVERAGES.name, _merge_batch)


def stream_series_averages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream all landed power series rows and return six-hour price and load averages per area."""
    path = new_scratch_path(spark, "dataset")
    run_available_now(
        update_averages(Landing(spark, landing_dir).stream("power_series"), path)
    )
    return Dataset.open(spark, path).read(AVERAGES).drop("total")

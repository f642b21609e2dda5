"""Backfills and incremental forward loads of stored series, without gaps or duplicates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.power import read_latest_cells
from wattlake.functions.times import HOUR, moment
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Dataset, Table, Transaction

POWER_CELLS = Table(
    "power_cells", time="ts", grain="month", lookup=("area",), routed=True
)


def extend(
    dataset: Dataset,
    table: Table,
    df: DataFrame,
    start: datetime,
    end: datetime,
    min_lag: timedelta = HOUR,
) -> Dataset:
    """Extend each member of a table to cover ``start <= time < end``.

    An empty member is loaded for the full range. Other members are backfilled up to their earliest
    stored timestamp, and loaded forward from their latest one if it is more than ``min_lag`` before
    ``end``. Rows are tagged with their ``direction``. Both directions are committed atomically, so
    an interrupted run cannot leave a gap that the next run would miss.
    """
    time_col = F.col(table.time)
    at_or_after_start = time_col >= moment(start)
    before_end = time_col < moment(end)
    stored_ranges = dataset.time_ranges(table)
    direction = F.when(
        ~table.member().isin(list(stored_ranges)) & at_or_after_start & before_end,
        "initial",
    )
    for member, (min_time, max_time) in stored_ranges.items():
        is_member = table.member() == member
        direction = direction.when(
            is_member & at_or_after_start & (time_col < moment(min_time)), "backfill"
        )
        if max_time < end - min_lag:
            direction = direction.when(
                is_member & (time_col > moment(max_time)) & before_end, "forward"
            )
    with Transaction(dataset) as transaction:
        transaction.append(
            table, df.withColumn("direction", direction).filter("direction is not null")
        )
    return transaction.result


def incremental_backfill_resume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize the rows added to the electricity tables by four runs over widening ranges, one a rerun."""
    cells_df = read_latest_cells(Landing(spark, landing_dir)).withColumnRenamed(
        "dataset", "table_name"
    )
    run_ranges = [
        (datetime(2024, 3, 31, 12), datetime(2024, 4, 1)),
        (datetime(2024, 3, 31, 12), datetime(2024, 4, 1)),
        (datetime(2015, 1, 1), datetime(2024, 4, 1, 12)),
        (datetime(2015, 1, 1), datetime(2024, 5, 1)),
    ]
    dataset, added_dfs = Dataset.scratch(spark), []
    for run_no, (start, end) in enumerate(run_ranges, 1):
        previous = dataset
        dataset = extend(dataset, POWER_CELLS, cells_df, start, end)
        added_dfs.append(
            dataset.since(previous)
            .read(POWER_CELLS)
            .withColumn("run_no", F.lit(run_no))
        )
    return (
        union_with_schema_merge(added_dfs)
        .groupBy(F.col("table_name").alias("dataset"), "run_no", "direction")
        .agg(
            F.count("*").alias("rows_added"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )

"""Stream gas readings into append-only tables per indicator and maintain the latest value per series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattlake.datasets.gas import INDICATOR_TABLES, SERIES_KEY, indicator_table
from wattlake.functions.times import day_of
from wattlake.session import new_scratch_path
from wattlake.sources.landing import Landing
from wattlake.streaming.sink import create_dataset_writer, run_available_now
from wattlake.warehouse.store import Dataset, Table, Transaction, repartition_for_write

ARRIVALS = Table(
    "arrivals", time="periodfrom", lookup=("operatorkey", "pointkey"), routed=True
)
LATEST_VALUES = Table("gauge", key=SERIES_KEY, routed=True)


def _append_batch(transaction: Transaction, batch: DataFrame) -> None:
    transaction.append(
        ARRIVALS, repartition_for_write(ARRIVALS, batch, ARRIVALS.lookup)
    )


def append_arrivals(flows: DataFrame, path: str) -> DataStreamWriter:
    """Append each incoming row to its indicator's table, including revisions and duplicates."""
    routed_flows = flows.filter(
        F.col("indicator_name").isin(*INDICATOR_TABLES)
    ).withColumn("table_name", indicator_table())
    return create_dataset_writer(routed_flows, path, ARRIVALS.name, _append_batch)


def _upsert_latest_values(transaction: Transaction, changed: DataFrame) -> None:
    """Upsert into one table per operator country, so a batch rewrites only the affected countries' tables."""
    country = F.lower(F.substring("operatorkey", 1, 2))
    transaction.upsert(
        LATEST_VALUES,
        changed.withColumn("table_name", F.concat(F.lit("gauge_"), country)),
    )


def update_gauge(flows: DataFrame, path: str) -> DataStreamWriter:
    """Maintain the value of the latest period for each series. Streaming state is one row per series."""
    reading = F.struct("periodfrom", "lastupdate", "flow_value")
    latest_values = (
        flows.filter("flow_value is not null")
        .groupBy(*SERIES_KEY)
        .agg(F.max(reading).alias("newest"))
    )
    return create_dataset_writer(
        latest_values.select(*SERIES_KEY, "newest.*"),
        path,
        LATEST_VALUES.name,
        _upsert_latest_values,
    ).outputMode("update")


def stream_gas_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream landed gas rows into the indicator tables and return daily aggregates per table."""
    path = new_scratch_path(spark, "dataset")
    run_available_now(
        append_arrivals(Landing(spark, landing_dir).stream("gas_flows"), path)
    )
    return (
        Dataset.open(spark, path)
        .read(ARRIVALS)
        .groupBy("table_name", day_of("periodfrom").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("flow_value").alias("total_value"),
            F.max("lastupdate").alias("last_update"),
        )
    )


def stream_gas_latest_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream all landed gas rows and return the latest non-null value for each series."""
    path = new_scratch_path(spark, "dataset")
    run_available_now(
        update_gauge(Landing(spark, landing_dir).stream("gas_flows"), path)
    )
    return Dataset.open(spark, path).read(LATEST_VALUES).drop("table_name")

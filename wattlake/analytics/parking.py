"""Car park availability metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.times import HOUR, time_bucket
from wattlake.plans.ledgers import in_time_ranges
from wattlake.sources.landing import Landing


def parking_free_average(
    spark: SparkSession,
    landing_dir: str,
    bucket_width: timedelta = HOUR,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    town: str = "",
) -> DataFrame:
    """Return the mean number of free spaces per car park and time bucket.

    Only includes readings with ``start <= read_at < end`` from car parks whose id starts with ``town``.
    """
    predicate = (
        F.col("parking_id").startswith(town)
        & F.col("read_at").isNotNull()
        & in_time_ranges("read_at", [(start, end)])
    )
    counts = Landing(spark, landing_dir).table("parking_counts").filter(predicate)
    return counts.groupBy(
        "parking_id", time_bucket("read_at", bucket_width).alias("bucket_start")
    ).agg(
        F.avg("free_spaces").alias("mean_free"),
        F.count("free_spaces").alias("n_values"),
    )

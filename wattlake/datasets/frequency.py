"""Grid frequency, measured every second and published as zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import german_number, number
from wattlake.functions.text import trimmed
from wattlake.functions.times import TIME_PATTERN, day_first_time, iso_time
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.archives import read_text_members
from wattlake.sources.delimited import read_lines
from wattlake.warehouse.store import Table

FREQUENCY = Table("frequency", time="date_time", grain="year")

FEED = "grid_frequency"


def parse_frequency_samples(blocks: DataFrame) -> DataFrame:
    """Parse each non-empty line of the extracted archives. Invalid timestamps and values become null.

    Single-file archives have lines like ``24.01.2010 13:30:00;49,987``. Multi-file archives have lines like
    ``2016/10/19,23:45:00,49.991``, in some years with an extra ``Frequ`` field before the value.
    """
    is_single_file = F.col("n_members") == 1
    lines = read_lines(blocks).withColumn(
        "cells",
        F.when(is_single_file, F.split("line", ";")).otherwise(F.split("line", ",")),
    )
    first, second, third, fourth = (
        trimmed(F.get("cells", index)) for index in range(4)
    )
    multi_file_ts = iso_time(
        F.concat(F.replace(first, F.lit("/"), F.lit("-")), F.lit(" "), second)
    )
    multi_file_value = F.when(third == "Frequ", fourth).otherwise(third)
    return lines.select(
        F.col("source").alias("file_path"),
        F.when(is_single_file, day_first_time(first, f" {TIME_PATTERN}"))
        .otherwise(multi_file_ts)
        .alias("date_time"),
        F.when(is_single_file, german_number(second))
        .otherwise(number(multi_file_value))
        .alias("frequency"),
    )


@load_once(FREQUENCY)
def load_frequency(load: Load) -> None:
    """Overwrite the frequency table with the samples from all readable archives."""
    blocks = load.accept_stored(FEED, read_text_members(load.landing.binaries(FEED)))
    load.replace(FREQUENCY, parse_frequency_samples(blocks))


def grid_frequency_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return frequency samples in Hz with their source archive and timestamp (no time zone conversion)."""
    return load_into(spark, landing_dir, target, load_frequency).read(FREQUENCY)

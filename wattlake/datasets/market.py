"""German electricity market exports: generation, prices, flows, forecasts and consumption.

The files are in wide format, with German number formatting and timestamps in Berlin local time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import german_number
from wattlake.functions.text import identifier, path_part
from wattlake.functions.times import HOUR, day_first_time, is_ambiguous_time, to_utc
from wattlake.plans.loading import Load, load_into
from wattlake.session import materialize
from wattlake.sources.delimited import Dialect, Field, melt_cells, read_records
from wattlake.warehouse.store import Table

SERIES = Table(
    "series", time="starts_at", grain="month", lookup=("zone", "series"), routed=True
)

FEED = "market_data"
DIALECT = Dialect(separator=";")
LOCAL_ZONE = "Europe/Berlin"
START, END = "Datum von", "Datum bis"
FIELDS = {
    "local_start": Field(START, day_first_time),
    "local_end": Field(END, day_first_time),
}


def parse_market_exports(
    files: DataFrame, series_name: Callable[[Column], Column]
) -> DataFrame:
    """Parse exports at ``TABLE/ZONE/NAME.csv`` into records with local start and end times and series labels."""
    records = read_records(
        files,
        DIALECT,
        FIELDS,
        table_name=path_part("source", 1),
        zone=path_part("source", 2),
        labels=F.transform(
            "header", lambda name: F.when(~name.isin(START, END), series_name(name))
        ),
    )
    return records.drop("header")


def with_utc_start(records: DataFrame) -> DataFrame:
    """Add ``starts_at`` in UTC.

    An ambiguous local time at the end of DST is treated as summer time on its first occurrence in a file
    and as standard time afterwards. The set of first occurrences is small and is joined back to all records.
    """
    ambiguous = records.filter(is_ambiguous_time("local_start", LOCAL_ZONE))
    first_seen = materialize(
        ambiguous.groupBy("source", "local_start").agg(
            F.min("line_no").alias("first_line")
        )
    )
    utc_start = to_utc("local_start", LOCAL_ZONE)
    starts_at = F.when(
        F.col("line_no") > F.col("first_line"), utc_start + HOUR
    ).otherwise(utc_start)
    return (
        records.join(first_seen, ["source", "local_start"], "left")
        .withColumn("starts_at", starts_at)
        .drop("first_line")
    )


def load_market_data(load: Load) -> None:
    """Unpivot new and refetched exports to long format and write them to all target tables at once."""
    records = parse_market_exports(
        load.changed_files([FEED], SERIES).select("source", "payload"), identifier
    )
    valid = load.accept(
        FEED,
        records.withColumn(
            "rejected", F.when(F.col("local_start").isNull(), "no start time")
        ),
    )
    ends_at = F.col("starts_at") + (F.col("local_end") - F.col("local_start"))
    cells = melt_cells(
        with_utc_start(valid).withColumn("ends_at", ends_at), german_number
    )
    series = cells.withColumnsRenamed({"source": "file_path", "label": "series"})
    load.append(
        SERIES,
        series.select(
            "file_path", "table_name", "zone", "starts_at", "ends_at", "series", "value"
        ),
    )


def market_data_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest market exports and return one row per cell with its table, zone, UTC period, series and value."""
    return load_into(spark, landing_dir, target, load_market_data).read(SERIES)

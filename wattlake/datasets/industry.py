"""Industrial load profiles, published as one row per site and one column per 15-minute interval of 2016."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number, small_whole_number, whole_number
from wattlake.functions.text import empty_as_null, lookup, path_part
from wattlake.functions.times import moment, add_intervals
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.archives import read_text_members
from wattlake.sources.delimited import Dialect, Field, melt_cells, read_records
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table
from wattlake.warehouse.wide import append_wide

PROFILES = Table("profiles", time="ts", grain="month", lookup=("site_id",), routed=True)
MASTER = Table("master")

FEED = "industrial_load"
DIALECT = Dialect(separator="\t")
FIELDS = {"site_id": Field(("id", "ID"), whole_number), "sector": Field("Sector")}
MEMBER_TABLES = {
    "load_profiles_tabsep.csv": "load",
    "hlt_profiles_tabsep.csv": "high_load_times",
    "master_data_tabsep.csv": "master",
}
# Intervals start at midnight on 1 January 2016, Berlin time. Expressed in UTC to avoid DST transitions.
START_TIME = datetime(2015, 12, 31, 23)
INTERVAL = timedelta(minutes=15)


def read_member_blocks(landing: Landing) -> DataFrame:
    """Read archive members as text blocks, each with its target ``table_name``."""
    table_name = lookup(path_part("member", -1), MEMBER_TABLES).alias("table_name")
    blocks = read_text_members(landing.binaries(FEED), repeat_header=True)
    return blocks.select("source", table_name, "payload", "rejected")


def parse_site_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per site and archive member, with values in ``cells`` and interval indexes in ``labels``.

    The 35,136 source columns stay in a single array so they never become columns in the query plan.
    """

    def parse_interval_index(column_name: Column) -> Column:
        return F.when(
            column_name.startswith("time"),
            small_whole_number(F.substr(column_name, F.lit(5))),
        )

    records = read_records(
        blocks.filter("table_name is not null"),
        DIALECT,
        FIELDS,
        labels=F.transform("header", parse_interval_index),
    )
    return records.withColumnRenamed("source", "file_path")


def interval_start_time(interval_index: str | Column) -> Column:
    """Return the UTC start time of a 15-minute interval, given its zero-based index within the year."""
    return add_intervals(moment(START_TIME), interval_index, INTERVAL)


@load_once(PROFILES)
def load_industry(load: Load) -> None:
    """Write load profiles and high-load times in long format, and the master data to a separate table."""
    blocks = load.accept_stored(FEED, read_member_blocks(load.landing))
    is_master = F.col("table_name") == "master"
    profiles = melt_cells(
        parse_site_rows(blocks.filter(~is_master)), number
    ).withColumn("ts", interval_start_time("label"))
    load.replace(
        PROFILES, profiles.select("file_path", "table_name", "site_id", "ts", "value")
    )
    sites = parse_site_rows(blocks.filter(is_master)).select(
        "file_path",
        F.col("header").alias("labels"),
        F.transform("cells", empty_as_null).alias("cells"),
    )
    load.clear(MASTER)
    append_wide(load, MASTER, sites, column_name=F.lower)


def industrial_load_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return power demand in kW and the high-load flag per site and 15-minute interval, in UTC."""
    return load_into(spark, landing_dir, target, load_industry).read(PROFILES)

"""Download worklists for the fetchers: time slices, missing days, corridor coverage gaps and links."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets import reserve
from wattlake.datasets.auctions import parse_auctions, has_horizon, loaded_ranges
from wattlake.datasets.gas import SERIES_KEY
from wattlake.functions.html import extract_option_values
from wattlake.functions.text import path_part
from wattlake.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    iso_date,
    moment,
    seconds_between,
)
from wattlake.operators.reshape import (
    explode_times,
    cross_join_axis,
    union_with_schema_merge,
)
from wattlake.session import materialize, spread
from wattlake.sources.landing import Landing, is_failed_download, usable


def plan_slices(
    df: DataFrame,
    key_col: str,
    time_col: str,
    begin: datetime,
    end: datetime,
    longest: timedelta,
    shortest: timedelta,
) -> DataFrame:
    """Return the half-open intervals to request so that each series covers ``begin`` to ``end``.

    Each series needs a backfill before its earliest timestamp and a forward load after its latest. Ranges
    shorter than ``shortest`` are skipped, and the rest are split into slices of at most ``longest``.
    """

    def build_range(direction: str, start: Column, stop: Column) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            start.alias("start"),
            stop.alias("stop"),
        )

    first_ts = F.coalesce(F.min(time_col), moment(begin))
    backfill = build_range("backfill", moment(begin), F.least(first_ts, moment(end)))
    forward = build_range(
        "forward", F.greatest(F.max(time_col), moment(begin)), moment(end)
    )
    ranges_df = (
        df.groupBy(key_col)
        .agg(F.array(backfill, forward).alias("ranges"))
        .select(key_col, F.inline("ranges"))
    )
    start, stop = F.col("start"), F.col("stop")
    slices_df = explode_times(
        ranges_df.filter(start + shortest <= stop), "slice_from", start, stop, longest
    )
    return slices_df.filter("slice_from < stop").select(
        key_col,
        "direction",
        (seconds_between(start, "slice_from") / (longest / SECOND) + 1)
        .cast("int")
        .alias("slice_no"),
        "slice_from",
        F.least(F.col("slice_from") + longest, stop).alias("slice_to"),
    )


def find_missing_days(
    df: DataFrame, key_cols: list[str], time_col: str, value_col: str, chunk_days: int
) -> DataFrame:
    """Find the days without a value in each series and split them into chunks within each month.

    Each series is checked from its own first day to the last day across all series. To minimize the
    shuffle, each month of a series is aggregated into one row with a bitmask of its populated days.
    """
    day = day_of(time_col)
    summaries_df = df.groupBy(
        *key_cols, F.trunc(day, "month").alias("month_start")
    ).agg(
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        F.bit_or(
            F.when(
                F.col(value_col).isNotNull(), F.pow(2, F.dayofmonth(day)).cast("bigint")
            )
        ).alias("filled"),
    )
    months_df = materialize(summaries_df)
    global_last_day = months_df.agg(F.max("last")).scalar()
    ranges_df = (
        months_df.groupBy(*key_cols)
        .agg(F.min("first").alias("first"))
        .withColumn("last", global_last_day)
    )
    month_starts = F.sequence(
        F.trunc("first", "month"), "last", F.expr("interval 1 month")
    )
    expected_df = ranges_df.withColumn("month_start", F.explode(month_starts))
    joined_df = expected_df.join(
        months_df.drop("first", "last"), [*key_cols, "month_start"], "left"
    )

    days = F.sequence(
        F.greatest("first", "month_start"), F.least("last", F.last_day("month_start"))
    )
    missing_days = F.filter(
        days,
        lambda date: F.getbit(F.coalesce("filled", F.lit(0)), F.dayofmonth(date)) == 0,
    )
    chunks = F.array(
        *(F.slice("missing", start, chunk_days) for start in range(1, 32, chunk_days))
    )
    chunks_df = joined_df.withColumn("missing", missing_days).select(
        "*", F.posexplode(chunks).alias("index", "days")
    )
    return chunks_df.filter(F.size("days") > 0).select(
        *key_cols,
        "month_start",
        (F.col("index") + 1).alias("chunk_no"),
        F.array_min("days").alias("first_day"),
        F.array_max("days").alias("last_day"),
        F.size("days").alias("n_days"),
    )


def meter_load_plan(
    spark: SparkSession,
    landing_dir: str,
    begin: datetime = datetime(2012, 12, 26),
    end: datetime = datetime(2013, 6, 1),
    now: datetime = datetime(2013, 3, 1),
) -> DataFrame:
    """Plan the outstanding four-week requests for each household meter. The last hour is not available yet."""
    readings_df = Landing(spark, landing_dir).table("meter_readings")
    return plan_slices(
        readings_df,
        "lclid",
        "read_at",
        begin,
        min(end, now - HOUR),
        longest=28 * DAY,
        shortest=2 * DAY,
    )


def gas_refetch_worklist(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batch the missing days of each gas series into requests of up to eight days within a month."""
    return find_missing_days(
        Landing(spark, landing_dir).table("gas_flows"),
        list(SERIES_KEY),
        "periodfrom",
        "flow_value",
        8,
    )


def reserve_missing_days(
    spark: SparkSession,
    landing_dir: str,
    begin: date = date(2020, 2, 1),
    today: date = date(2024, 5, 1),
) -> DataFrame:
    """Find the date ranges from ``begin`` to yesterday for which a tender table has no usable sheet."""
    landing = Landing(spark, landing_dir)
    day = iso_date(F.substring_index(path_part("source", 2), "_", 1))
    covered_day = F.when(
        ~is_failed_download() & (day >= F.lit(begin)) & (day < F.lit(today)), day
    )
    # Add sentinel days just outside the range for each table, so leading and trailing gaps need no special case.
    padded_days = F.explode(
        F.array_compact(F.array(F.lit(begin - DAY), covered_day, F.lit(today)))
    ).alias("day")
    sheets_df = union_with_schema_merge(map(landing.texts, reserve.FEEDS))
    days_df = sheets_df.select(
        path_part("source", 1).alias("table_name"), padded_days
    ).distinct()
    prev_day = F.lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    gaps_df = days_df.select(
        "table_name",
        F.date_add(prev_day, 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
    )
    return gaps_df.withColumn("n_days", F.datediff("last_day", "first_day") + 1).filter(
        "n_days > 0"
    )


def auction_coverage_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the loaded range for every corridor and horizon pair, including pairs that were never loaded."""
    auctions_df = parse_auctions(Landing(spark, landing_dir)).filter(
        "corridor is not null"
    )
    ranges_df = loaded_ranges(auctions_df.filter(~has_horizon("intraday")))
    matrix_df = cross_join_axis(
        ranges_df.select("corridor").distinct(), ranges_df.select("horizon").distinct()
    )
    return matrix_df.join(ranges_df, ["corridor", "horizon"], "left").fillna(
        {"n_auctions": 0}
    )


def page_link_discovery(
    spark: SparkSession,
    landing_dir: str,
    export_url: str = "https://files.example/export",
) -> DataFrame:
    """Extract the first export link, solar unit codes and turbine IDs from each index page, numbered in order."""
    export_link = F.regexp_extract("payload", f'{re.escape(export_url)}[^"]*', 0)
    matches_by_kind = F.create_map(
        F.lit("export"),
        F.array_remove(F.array(export_link), ""),
        F.lit("unit"),
        F.regexp_extract_all(
            "payload", F.lit(r"login\.php\?p=;([\p{L}\p{Nd}_]{2});"), 1
        ),
        F.lit("turbine"),
        extract_option_values("payload", "chosen-select"),
    )
    pages_df = spread(
        usable(Landing(spark, landing_dir).responses("index_page")), "source"
    )
    kinds_df = pages_df.select(
        F.col("source").alias("request_key"),
        F.explode(matches_by_kind).alias("kind", "finds"),
    )
    matches_df = kinds_df.select(
        "request_key", "kind", F.posexplode("finds").alias("position", "found")
    )
    return matches_df.withColumn("position", F.col("position") + 1)

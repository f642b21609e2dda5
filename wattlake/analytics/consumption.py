"""Load profiles and summaries of households, buildings and industrial sites."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets import industry
from wattlake.datasets.households import consumption, read_valid_consumption
from wattlake.functions.numbers import number
from wattlake.functions.times import HOUR, day_of, moment, time_bucket
from wattlake.operators.ordered import Series, fill_time_gaps
from wattlake.session import materialize, new_scratch_path
from wattlake.sources.landing import Landing
from wattlake.warehouse.transfer import export_csv, import_csv

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def half_hour_of_day(time_col: str) -> Column:
    """Return a timestamp's half-hour ``slot`` within the day, from 0 to 47."""
    return (F.hour(time_col) * 2 + F.minute(time_col) / 30).cast("int").alias("slot")


def household_hourly_average(
    spark: SparkSession, landing_dir: str, year: int = 2012, tariff: str = "Std"
) -> DataFrame:
    """Average the half-hourly household consumption per hour for one tariff and year."""
    read_at = F.col("read_at")
    in_year = (read_at >= moment(datetime(year, 1, 1))) & (
        read_at < moment(datetime(year + 1, 1, 1))
    )
    readings = consumption(Landing(spark, landing_dir)).filter(
        in_year & (F.col("tariff") == tariff)
    )
    return readings.groupBy(time_bucket(read_at, HOUR).alias("hour_start")).agg(
        F.avg("energy_kwh").alias("average_kwh"),
        F.count("energy_kwh").alias("n_values"),
    )


def meter_gap_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Resample each household to hourly means and fill gaps by forward fill, backward fill and both."""
    by_hour = consumption(Landing(spark, landing_dir)).groupBy(
        "lclid", time_bucket("read_at", HOUR).alias("hour_start")
    )
    hourly_means = materialize(by_hour.agg(F.avg("energy_kwh").alias("mean")))
    series = Series(["lclid"], "hour_start")
    gap_filled = fill_time_gaps(
        hourly_means, series, HOUR, before={"earlier": "mean"}, after={"later": "mean"}
    )
    observed_mean = F.when(~F.col("is_filled"), F.col("mean"))
    return gap_filled.select(
        "lclid",
        "hour_start",
        observed_mean.alias("mean_kwh"),
        F.coalesce(observed_mean, "earlier").alias("forward_kwh"),
        F.coalesce("mean", "later").alias("backward_kwh"),
        F.coalesce("mean", "later", "earlier").alias("filled_kwh"),
    )


def hourly_totals(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Sum consumption across households and average the totals per hour. Hours without data are null."""
    readings_in_range = readings.filter(
        F.col("read_at").between(moment(start), moment(end))
    )
    totals = readings_in_range.groupBy("read_at").agg(
        F.sum("energy_kwh").alias("total")
    )
    hourly_means = totals.groupBy(time_bucket("read_at", HOUR).alias("hour_start")).agg(
        F.avg("total").alias("mean")
    )
    gap_filled = fill_time_gaps(
        materialize(hourly_means), Series([], "hour_start"), HOUR
    )
    return gap_filled.select(
        "hour_start", F.when(~F.col("is_filled"), F.col("mean")).alias("mean_total_kwh")
    )


def meter_hourly_csv_export(
    spark: SparkSession, landing_dir: str, year: int = 2012, target: str | None = None
) -> DataFrame:
    """Export a year of hourly household totals as CSV to a new folder, and read the export back."""
    totals = hourly_totals(
        consumption(Landing(spark, landing_dir)),
        datetime(year, 1, 1),
        datetime(year + 1, 1, 1),
    )
    target = target or new_scratch_path(spark, "export")
    export_csv(totals.orderBy("hour_start"), target)
    return import_csv(spark, target, totals.schema)


def meter_load_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute approximate load percentiles (p50, p90, p99) per tariff and half-hour slot."""
    readings = read_valid_consumption(Landing(spark, landing_dir)).filter(
        "tariff is not null"
    )
    percentiles = F.percentile_approx(
        "energy_kwh", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return readings.groupBy("tariff", half_hour_of_day("read_at")).agg(
        F.count("*").alias("n_values"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def active_meter_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the number of reporting households per day, per month and overall from daily HLL sketches."""
    daily_sketches = (
        read_valid_consumption(Landing(spark, landing_dir))
        .groupBy(day_of("read_at").alias("day"))
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_agg(F.xxhash64("lclid"), SKETCH_BITS).alias("sketch"),
        )
    )
    day = F.col("day").cast("string")
    periods = daily_sketches.withColumn(
        "period",
        F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("OVERALL"))),
    )
    return periods.groupBy("period").agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("households"),
    )


def household_peak_coincidence(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the ratio of the households' coincident peak to the sum of their individual peaks per tariff and day.

    Households peak at different times, so this ``coincidence`` factor is used to size local grids.
    Duplicate readings for a household and half hour resolve to the maximum; tied peaks to the earliest slot.
    """
    readings = read_valid_consumption(Landing(spark, landing_dir)).filter(
        "tariff is not null"
    )
    group_keys = ["tariff", "day"]
    slot_loads = readings.groupBy(
        "tariff", day_of("read_at").alias("day"), "lclid", half_hour_of_day("read_at")
    ).agg(F.max("energy_kwh").alias("kwh"))
    household_peaks = (
        slot_loads.groupBy(*group_keys, "lclid")
        .agg(F.max("kwh").alias("kwh"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_households"), F.sum("kwh").alias("own_peaks_kwh"))
    )
    # Round far below the meter resolution so that floating-point summation order cannot break ties.
    slot_totals = slot_loads.groupBy(*group_keys, "slot").agg(
        F.round(F.sum("kwh"), 6).alias("kwh")
    )
    coincident_peaks = slot_totals.groupBy(*group_keys).agg(
        F.max("kwh").alias("joint_peak_kwh"),
        F.max_by("slot", F.struct("kwh", -F.col("slot"))).alias("peak_slot"),
    )
    return household_peaks.join(coincident_peaks, group_keys).withColumn(
        "coincidence", F.try_divide("joint_peak_kwh", "own_peaks_kwh")
    )


def _site_load_profiles(site_rows: DataFrame) -> DataFrame:
    """Return one row per site with load data: its ``sector`` and time-ordered ``loads`` and high-load ``flags``.

    A site has at most one row per archive member, so array sizes are bounded by the intervals in a year.
    """
    sorted_cells = F.sort_array(
        F.filter(
            F.arrays_zip("labels", "cells"), lambda cell: cell["labels"].isNotNull()
        )
    )

    def get_table_value(table: str, value: Column) -> Column:
        return F.any_value(
            F.when(F.col("table_name") == table, value), ignoreNulls=True
        )

    sites = site_rows.groupBy("file_path", "site_id").agg(
        get_table_value("master", F.col("sector")).alias("sector"),
        get_table_value("load", F.transform(sorted_cells["cells"], number)).alias(
            "loads"
        ),
        get_table_value(
            "high_load_times", F.transform(sorted_cells["cells"], number)
        ).alias("flags"),
    )
    return sites.filter("loads is not null")


def industrial_peak_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each industrial site's annual energy, peak load, full-load hours and peak in high-load periods."""
    sites = _site_load_profiles(
        industry.parse_site_rows(
            industry.read_member_blocks(Landing(spark, landing_dir))
        )
    )
    peak = F.col("peak_kw")
    load_sum = F.aggregate(
        F.array_compact("loads"), F.lit(0.0), lambda acc, load: acc + load
    )
    sites = sites.withColumn("peak_kw", F.array_max("loads"))
    return sites.withColumn(
        "energy_kwh", F.when(peak.isNotNull(), load_sum * (industry.INTERVAL / HOUR))
    ).select(
        "file_path",
        "site_id",
        "sector",
        "energy_kwh",
        peak,
        industry.interval_start_time(F.array_position("loads", peak) - 1).alias(
            "peak_at"
        ),
        F.try_divide("energy_kwh", peak).alias("full_load_hours"),
        F.array_max(
            F.zip_with("loads", "flags", lambda kw, flag: F.when(flag == 1, kw))
        ).alias("high_load_peak_kw"),
    )

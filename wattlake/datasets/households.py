"""Household demand: half-hourly meter readings, appliance logs and published synthetic profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import NUMBER_PATTERN, number, whole_number
from wattlake.functions.times import from_epoch, iso_time
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.delimited import (
    CSV,
    Dialect,
    Field,
    headers_after,
    melt_cells,
    header_position,
    read_records,
)
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table

CONSUMPTION = Table("consumption", time="read_at", lookup=("lclid",))
APPLIANCE_LOAD = Table("appliance_load", time="ts", grain="month", lookup=("house",))
SYNTHETIC_PROFILES = Table(
    "synthetic_profiles", key=("profile",), lookup=("profile", "series", "ts")
)

APPLIANCE_FIELDS = {
    "ts": Field("Time", iso_time),
    "aggregate_w": Field("Aggregate", whole_number),
    **{
        f"appliance{index}": Field(f"Appliance{index}", whole_number)
        for index in range(1, 10)
    },
}
PROFILE_DIALECT = Dialect(separator=";", preamble_prefix="#")
EPOCH_SECONDS = "unixtimestamp"


def _has_numeric_reading() -> Column:
    return F.col("kwh_hh").rlike(rf"^ *{NUMBER_PATTERN} *\z")


def _select_timestamped_readings(readings: DataFrame, kwh: Column) -> DataFrame:
    energy = kwh.try_cast("double").alias("energy_kwh")
    return readings.filter("read_at is not null").select(
        "lclid", F.col("stdortou").alias("tariff"), "read_at", energy
    )


def consumption(landing: Landing) -> DataFrame:
    """Return timestamped meter readings with kWh cast to double. Non-numeric values become null."""
    return _select_timestamped_readings(
        landing.table("meter_readings"), F.when(_has_numeric_reading(), F.col("kwh_hh"))
    )


def read_valid_consumption(landing: Landing) -> DataFrame:
    """Return the meter readings that have both a timestamp and a numeric value."""
    return _select_timestamped_readings(
        landing.table("meter_readings").filter(_has_numeric_reading()), F.col("kwh_hh")
    )


@load_once(CONSUMPTION)
def load_consumption(load: Load) -> None:
    """Load meter readings, including duplicates, and report those without a timestamp as rejected."""
    invalid_readings = load.landing.table("meter_readings").filter("read_at is null")
    load.report(
        "meter_readings",
        invalid_readings.select(F.col("lclid").alias("source")),
        "no time",
    )
    load.replace(CONSUMPTION, consumption(load.landing))


def parse_appliance_logs(files: DataFrame) -> DataFrame:
    """Parse per-house logs into power readings in watts. ``ts`` is null for invalid timestamps."""
    records = read_records(files, CSV, APPLIANCE_FIELDS)
    return records.select(F.col("source").alias("house"), *APPLIANCE_FIELDS, "line_no")


@load_once(APPLIANCE_LOAD)
def load_appliances(load: Load) -> None:
    """Load the appliance logs of all houses into one table."""
    validation_columns = {
        "source": F.col("house"),
        "rejected": F.when(F.col("ts").isNull(), "invalid time"),
    }
    records = load.accept(
        "appliance_load",
        parse_appliance_logs(load.texts("appliance_load")).withColumns(
            validation_columns
        ),
    )
    load.replace(APPLIANCE_LOAD, records.drop("source", "line_no"))


@load_once(SYNTHETIC_PROFILES)
def load_synthetic_profiles(load: Load) -> None:
    """Upsert each landed electricity, hot water or heating profile, with UTC timestamps from epoch seconds."""
    records = read_records(
        load.texts("synthetic_profile"),
        PROFILE_DIALECT,
        {"ts": Field(EPOCH_SECONDS, lambda text: from_epoch(whole_number(text)))},
        profile=F.regexp_replace("source", r"^([^/]*)/(.*?)(?:\.dat)?\z", "$1_$2"),
        labels=headers_after(header_position(EPOCH_SECONDS)),
    )
    unpivoted = melt_cells(records, number).select(
        "profile", "ts", F.col("label").alias("series"), "value"
    )
    load.upsert(SYNTHETIC_PROFILES, unpivoted)


def household_meter_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each household's half-hourly consumption and tariff."""
    return load_into(spark, landing_dir, target, load_consumption).read(CONSUMPTION)


def appliance_load_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the power draw of each house and its nine appliances, sampled about every eight seconds."""
    return load_into(spark, landing_dir, target, load_appliances).read(APPLIANCE_LOAD)


def synthetic_profile_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the synthetic profiles in long format, with the profile name as ``table_name``."""
    profiles = load_into(spark, landing_dir, target, load_synthetic_profiles).read(
        SYNTHETIC_PROFILES
    )
    return profiles.withColumnRenamed("profile", "table_name")

"""Generation capacities, capacity factors, solar feed-in and wind turbine power curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import german_number, number, whole_number
from wattlake.functions.splines import fill_cubic
from wattlake.functions.text import path_part
from wattlake.functions.times import day_first_time, day_of, iso_time
from wattlake.operators.keys import earliest
from wattlake.operators.reshape import cross_join_axis
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.delimited import (
    CSV,
    Dialect,
    Field,
    headers_after,
    melt_cells,
    read_records,
)
from wattlake.sources.documents import json_member, read_documents
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Dataset, Table
from wattlake.warehouse.wide import (
    append_wide,
    read_cells,
    disambiguate_duplicate_labels,
)

NATIONAL_CAPACITY = Table("national_capacity")
CAPACITY_FACTORS = Table("capacity_factors", time="ts", grain="year", routed=True)
SOLAR_FEEDIN = Table(
    "solar_feedin", time="read_at", grain="month", lookup=("plant_id", "plant")
)
POWER_CURVES = Table("power_curves", lookup=("model", "wind_speed"))

CAPACITY_FIELDS = {
    "technology": Field("technology"),
    "source": Field("source"),
    "year": Field("year", whole_number),
    "country": Field("country"),
    "capacity": Field("capacity", number),
    "comment": Field("comment"),
}
FEEDIN_DIALECT = Dialect(preamble_lines=4)
CURVE_CHART_SCHEMA = "struct<labels array<double>, datasets array<struct<label string, data array<double>>>>"
NEGLIGIBLE_KW = 1e-6


def load_national_capacity(load: Load) -> None:
    """Overwrite the installed capacities per technology, source, year and country."""
    capacities = read_records(
        load.texts("national_capacity"), CSV, CAPACITY_FIELDS, file_path=F.col("source")
    )
    load.replace(NATIONAL_CAPACITY, capacities.select("file_path", *CAPACITY_FIELDS))


def create_capacity_totals_function(dataset: Dataset) -> None:
    """Register a temporary SQL table function, queried as ``SELECT * FROM national_capacity_totals()``."""
    dataset.read(NATIONAL_CAPACITY).createOrReplaceTempView("stored_national_capacity")
    dataset.spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION national_capacity_totals()
        RETURNS TABLE (year BIGINT, country STRING, technology STRING, total_production DOUBLE)
        RETURN SELECT year, country, technology, sum(capacity)
               FROM stored_national_capacity
               GROUP BY year, country, technology
               ORDER BY year, country, technology
    """)


def _factor_table(header: Column) -> Column:
    folder = path_part("source", 1)
    return (
        F.when(folder == "solar", "capacity_solar")
        .when((folder == "wind") & header.endswith("_ON"), "capacity_wind_on")
        .when((folder == "wind") & header.endswith("_OFF"), "capacity_wind_off")
    )


def _factor_target(table_name: Column) -> Column:
    """Build a struct of the target table name and the country label of each source column routed to it."""

    def extract_country(header: Column) -> Column:
        code = F.when(table_name == "capacity_solar", header).otherwise(
            F.substring_index(header, "_", 1)
        )
        return F.when(_factor_table(header) == table_name, F.lower(code))

    countries = disambiguate_duplicate_labels(
        F.transform(headers_after(1), extract_country)
    )
    return F.struct(table_name.alias("table_name"), countries.alias("labels"))


@load_once(CAPACITY_FACTORS)
def load_capacity_factors(load: Load) -> None:
    """Overwrite the onshore, offshore and solar tables, each with one column per country."""
    targets = F.transform(
        F.array_distinct(F.array_compact(F.transform("header", _factor_table))),
        _factor_target,
    )
    records = read_records(
        load.texts("capacity_factor"), CSV, {"ts": Field(1, iso_time)}, targets=targets
    )
    factors = records.withColumn("cells", F.transform("cells", number))
    rows = factors.select(
        F.col("source").alias("file_path"), F.inline("targets"), "ts", "cells"
    )
    load.clear(CAPACITY_FACTORS)
    append_wide(load, CAPACITY_FACTORS, rows)


def load_solar_feedin(load: Load) -> None:
    """Append the days past each solar unit's high-water mark, with one row per timestamp and plant.

    The portal returns at most one value for a day without data; such days are rejected and reported.
    """
    files = load.usable("solar_feedin", load.landing.latin1_texts("solar_feedin"))
    payload = F.col("payload")
    n_records = (
        F.size(
            F.filter(
                FEEDIN_DIALECT.records(payload), lambda record: record.rlike(r"\S")
            )
        )
        - 1
    )
    n_plants = F.size(FEEDIN_DIALECT.cells(FEEDIN_DIALECT.first_record(payload))) - 1
    valid = load.accept(
        "solar_feedin",
        files.withColumn("rejected", F.when(n_records * n_plants < 2, "empty day")),
    )
    fields = {"read_at": Field(1, day_first_time)}
    records = read_records(
        valid,
        FEEDIN_DIALECT,
        fields,
        plant_id=path_part("source", 1),
        labels=headers_after(1),
    )
    feedin = melt_cells(records, german_number).select(
        "plant_id", F.col("label").alias("plant"), "read_at", "value"
    )
    load.append_beyond(SOLAR_FEEDIN, feedin, "plant_id", mark=day_of("read_at"))


def read_power_curves(landing: Landing) -> DataFrame:
    """Read one row per turbine (``source``) with its ``model``, wind ``speeds`` and sparse ``powers``."""
    curve = F.get("content.datasets", 0)
    return read_documents(
        landing.responses("turbine_curve"), json_member("data", CURVE_CHART_SCHEMA)
    ).select(
        "source",
        "rejected",
        curve["label"].alias("model"),
        F.col("content.labels").alias("speeds"),
        curve["data"].alias("powers"),
    )


@load_once(POWER_CURVES)
def load_power_curves(load: Load) -> None:
    """Overwrite the power curves with one spline-interpolated curve per model on a shared wind speed axis.

    The axis contains every speed at which any model produces power. Missing values are filled with 0.
    """
    valid_curves = load.accept("turbine_curve", read_power_curves(load.landing))
    curves = earliest(
        valid_curves,
        ["model"],
        F.struct(F.col("source").try_cast("decimal(38, 0)"), "source"),
    )
    interpolated = F.arrays_zip(
        F.col("speeds").alias("wind_speed"),
        fill_cubic("speeds", "powers").alias("power_kw"),
    )
    points = load.shared(curves.select("model", F.inline_outer(interpolated)))
    speed_axis = (
        points.filter(F.col("power_kw") > NEGLIGIBLE_KW).select("wind_speed").distinct()
    )
    grid = cross_join_axis(points.select("model").distinct(), speed_axis).withColumn(
        "on_axis", F.lit(True)
    )
    aligned = (
        points.unionByName(grid, allowMissingColumns=True)
        .groupBy("model", "wind_speed")
        .agg(
            F.greatest(F.max("power_kw"), F.lit(0.0)).alias("power_kw"),
            F.max("on_axis").alias("on_axis"),
        )
    )
    load.replace(POWER_CURVES, aligned.filter("on_axis").drop("on_axis"))


def power_curves_wide(dataset: Dataset, models: Sequence[str]) -> DataFrame:
    """Pivot the stored curves of the given models into one column per model."""
    curves = dataset.read(POWER_CURVES).filter(F.col("model").isin(*models))
    return curves.groupBy("wind_speed").pivot("model", list(models)).max("power_kw")


def national_capacity_totals(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load installed capacities and return totals per year, country and technology via the SQL table function."""
    create_capacity_totals_function(
        load_into(spark, landing_dir, target, load_national_capacity)
    )
    return spark.sql("SELECT * FROM national_capacity_totals()")


def capacity_factor_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return hourly capacity factors per table and country."""
    cells = read_cells(
        load_into(spark, landing_dir, target, load_capacity_factors), CAPACITY_FACTORS
    )
    return cells.withColumnsRenamed({"label": "country", "value": "factor"})


def solar_feedin_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return solar feed-in per unit, plant and local timestamp."""
    return load_into(spark, landing_dir, target, load_solar_feedin).read(SOLAR_FEEDIN)


def turbine_curve_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each turbine model's power output at every wind speed on the shared axis."""
    return load_into(spark, landing_dir, target, load_power_curves).read(POWER_CURVES)

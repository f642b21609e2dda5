"""Building datasets: meter readings, footprints with heat demand, and the building stock typology."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.regions import NO_REGION, with_district
from wattlake.functions.geometry import area_and_centroid, vertices
from wattlake.functions.numbers import number, small_whole_number
from wattlake.functions.projection import utm_to_degrees
from wattlake.functions.text import lookup, path_part
from wattlake.functions.times import from_epoch
from wattlake.operators.keys import earliest
from wattlake.operators.ordered import Series, fill_nulls
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.delimited import Dialect, Field, read_records
from wattlake.sources.documents import (
    geojson_features,
    json_member,
    read_documents,
    read_features,
)
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table

METERS = Table(
    "meters",
    time="ts",
    grain="month",
    key=("bilanzkreis_id", "ts"),
    lookup=("bilanzkreis_id",),
)
BUILDINGS = Table("buildings", key=("bilanzkreis_id",), lookup=("bilanzkreis_id",))
HEAT_DENSITY = Table("heat_density")
FOOTPRINTS = Table("footprints_in_degrees")
TYPOLOGY = Table("typology", lookup=("file_path", "row_no"))

MEDIUM_COLUMNS = {"strom": "strom_kwh", "wasser": "wasser_m3", "waerme": "waerme_kwh"}
MASTER_COLUMNS = (
    "building_id",
    "lat",
    "lon",
    "beschreibung",
    "strasse",
    "plz",
    "stadt",
)
FOOTPRINT_UTM_ZONE = 32

TYPOLOGY_DIALECT = Dialect(separator=";", preamble_lines=14, header=False)
FIRST_TYPOLOGY_COLUMN = 52
# Spreadsheet columns, starting at column 52. Metrics are per square metre, and per year where applicable.
TYPOLOGY_LABELS = (
    "method",
    "variant_class",
    "type_class",
    "building_type",
    "combination_id",
    "age_class",
    "variant",
    "heating_class",
)
TYPOLOGY_AREAS = ("reference_area_m2", "living_area_m2")
TYPOLOGY_METRICS = (
    "heat_transfer_envelope_w_per_k",
    "heat_transfer_living_area_w_per_k",
    "useful_heat_space_kwh",
    "useful_heat_water_kwh",
    "generated_heat_space_kwh",
    "generated_heat_water_kwh",
    "final_energy_fossil_kwh",
    "final_energy_biomass_kwh",
    "final_energy_electricity_kwh",
    "generated_electricity_kwh",
    "primary_energy_total_kwh",
    "primary_energy_non_renewable_kwh",
    "co2_kg",
    "energy_cost_eur",
)
# The third digit of a variant code is the renovation state; the second is the heating type.
RENOVATIONS = {"1": "Unsaniert", "2": "Saniert"}
OTHER_RENOVATION = "Modern"
HEATINGS = {"0": "Gas", "1": "Bio"}
OTHER_HEATING = "Strom"
# The oldest age class, "... - 1859", and the newest, "2015 - ...", are open-ended.
OLDEST_CLASS_END = 1859
FIRST_YEAR = 1800
LAST_YEAR = 2023


def parse_meter_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a row with its building, medium, start date and two (timestamp, value) series."""
    result = json_member(
        "result", "struct<series array<struct<data array<array<double>>>>>"
    )
    parsed = read_documents(responses, result["series"]["data"]).select(
        "source",
        "rejected",
        path_part("source", 1).alias("bilanzkreis_id"),
        path_part("source", 2).alias("medium"),
        path_part("source", 3).try_cast("date").alias("first_day"),
        F.get("content", 0).alias("consumption"),
        F.get("content", 1).alias("temperature"),
    )
    is_empty = F.get("consumption", 0).isNull() | F.get("temperature", 0).isNull()
    return parsed.withColumn(
        "rejected", F.coalesce("rejected", F.when(is_empty, "empty series"))
    )


def _pair_timestamp() -> Column:
    return from_epoch(
        F.get("pair", 0).try_cast("bigint"), timedelta(milliseconds=1)
    ).alias("ts")


def meter_samples(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per response and timestamp present in both series, keeping the first of any duplicates."""
    group_columns = ["bilanzkreis_id", "first_day", *extra_columns]
    pairs = responses.withColumn("n_consumption", F.size("consumption")).select(
        *group_columns,
        "n_consumption",
        F.posexplode(F.concat("consumption", "temperature")).alias("position", "pair"),
    )
    is_consumption = F.col("position") < F.col("n_consumption")
    samples = pairs.groupBy(*group_columns, _pair_timestamp()).agg(
        F.min_by(F.get("pair", 1), F.when(is_consumption, F.col("position"))).alias(
            "consumption"
        ),
        F.min_by(F.get("pair", 1), F.when(~is_consumption, F.col("position"))).alias(
            "temperatur"
        ),
        (F.bool_or(is_consumption) & F.bool_or(~is_consumption)).alias("in_both"),
    )
    return samples.filter("in_both and ts is not null").drop("in_both")


def load_meters(load: Load) -> None:
    """Append new hourly power, water, heat and outdoor temperature readings for each building.

    Within a period, a timestamp is kept only if every response reports it with the same temperature.
    Overlapping periods are deduplicated by keeping the row from the earliest one.
    """
    period_key = ["bilanzkreis_id", "first_day"]
    responses = load.accept(
        "building_meter",
        parse_meter_responses(load.landing.responses("building_meter")),
    )
    responses = responses.withColumn(
        "n_media", F.count("*").over(Window.partitionBy(*period_key))
    )
    temperature = F.col("temperatur")
    consumption = F.col("consumption")
    same_temperature = (F.count(temperature) == F.count("*")) & (
        F.min(temperature) == F.max(temperature)
    )
    hourly_readings = (
        meter_samples(responses, "medium", "n_media")
        .groupBy(*period_key, "ts")
        .agg(
            *(
                F.max(F.when(F.col("medium") == medium, consumption)).alias(name)
                for medium, name in MEDIUM_COLUMNS.items()
            ),
            F.max(temperature).alias("temperatur"),
            (
                (F.count("*") == F.max("n_media"))
                & (same_temperature | (F.count(temperature) == 0))
            ).alias("agreed"),
        )
    )
    deduplicated = earliest(
        hourly_readings.filter("agreed"), METERS.key, "first_day"
    ).drop("first_day", "agreed")
    load.append_beyond(METERS, deduplicated, "bilanzkreis_id")


def metered_totals(responses: DataFrame) -> DataFrame:
    """Sum each medium per building and count hours with data (``n_hours``). Overlaps use the earliest period."""
    series_key = ["bilanzkreis_id", "medium"]
    supported = responses.filter(F.col("medium").isin(*MEDIUM_COLUMNS))
    pairs = supported.select(
        *series_key, "first_day", F.posexplode("consumption").alias("position", "pair")
    )
    samples = pairs.select(
        *series_key,
        "first_day",
        "position",
        _pair_timestamp(),
        F.get("pair", 1).alias("value"),
    )
    period_samples = earliest(
        samples, [*series_key, "first_day", "ts"], "position"
    ).dropna(subset=["ts", "value"])
    return (
        earliest(period_samples, [*series_key, "ts"], "first_day")
        .groupBy("bilanzkreis_id")
        .agg(
            F.count_distinct("ts").alias("n_hours"),
            *(
                F.sum(F.when(F.col("medium") == medium, F.col("value"))).alias(name)
                for medium, name in MEDIUM_COLUMNS.items()
            ),
        )
    )


@load_once(BUILDINGS)
def load_buildings(load: Load) -> None:
    """Overwrite the buildings table with master data enriched with districts and consumption totals."""
    master_data = load.landing.table("master_data").filter("kind = 'building'")
    buildings = master_data.select(
        F.col("code").alias("bilanzkreis_id"), *MASTER_COLUMNS
    )
    coordinates = buildings.selectExpr(
        "bilanzkreis_id", "lon as longitude", "lat as latitude"
    ).dropna()
    districts = with_district(load.landing, coordinates).select(
        "bilanzkreis_id", "nuts3"
    )
    totals = metered_totals(
        parse_meter_responses(load.landing.responses("building_meter"))
    )
    enriched = buildings.join(districts, "bilanzkreis_id", "left").join(
        totals, "bilanzkreis_id", "left"
    )
    load.replace(BUILDINGS, enriched.fillna({"nuts3": NO_REGION, "n_hours": 0}))


def read_footprint_collections(landing: Landing) -> DataFrame:
    """Read the landed GeoJSON documents of building footprints and their annual heat demand."""
    features = geojson_features("building_id string, usage string, heat_kwh bigint")
    return read_documents(landing.texts("heat_density"), features)


def _read_footprints(load: Load) -> DataFrame:
    collections = load.accept("heat_density", read_footprint_collections(load.landing))
    return read_features(collections).withColumnRenamed("source", "file_path")


@load_once(HEAT_DENSITY)
def load_heat_density(load: Load) -> None:
    """Overwrite the heat density table with each footprint's area, centroid and heat demand per square metre."""
    buildings = _read_footprints(load).withColumn(
        "measures", area_and_centroid("geometry")
    )
    derived_columns = {
        "area_m2": F.col("measures.area"),
        "centre_x": F.col("measures.x"),
        "centre_y": F.col("measures.y"),
        "kwh_per_m2": F.try_divide("heat_kwh", "measures.area"),
    }
    load.replace(HEAT_DENSITY, buildings.withColumns(derived_columns).drop("measures"))


@load_once(FOOTPRINTS)
def load_footprints(load: Load) -> None:
    """Overwrite the footprints table, reprojecting to longitude and latitude to match regions and maps."""
    footprints = _read_footprints(load).filter("geometry is not null")
    reprojected_geometry = utm_to_degrees("geometry", FOOTPRINT_UTM_ZONE).alias(
        "geometry"
    )
    load.replace(
        FOOTPRINTS, footprints.select("file_path", "building_id", reprojected_geometry)
    )


def _decode_variants(variants: DataFrame) -> DataFrame:
    first_year = small_whole_number(F.regexp_extract("age_class", r"\d{4}", 0))
    last_year = small_whole_number(F.regexp_extract("age_class", r"\d{4}\z", 0))
    decoded = variants.withColumns(
        {
            "renovation": F.coalesce(
                lookup(F.substring("variant", 3, 1), RENOVATIONS),
                F.lit(OTHER_RENOVATION),
            ),
            "heating": F.coalesce(
                lookup(F.substring("variant", 2, 1), HEATINGS), F.lit(OTHER_HEATING)
            ),
            "year_from": F.when(first_year == OLDEST_CLASS_END, FIRST_YEAR).otherwise(
                first_year
            ),
            "year_to": F.coalesce(last_year, F.lit(LAST_YEAR)),
        }
    )
    years = F.regexp_replace(
        F.replace("age_class", F.lit(" ... "), F.lit("-")), r"- \.\.\.|\.\.\. -", ""
    )
    method = F.col("method")
    method_code = (
        F.when(method.contains("Standard"), "A")
        .when(method.contains("korrigiert"), "B")
        .otherwise(method)
    )
    return decoded.withColumn(
        "type_id",
        F.concat_ws("_", "type_class", years, "renovation", "heating", method_code),
    )


@load_once(TYPOLOGY)
def load_typology(load: Load) -> None:
    """Overwrite the typology table. Nulls from merged cells are forward-filled, then backward-filled."""
    columns = TYPOLOGY_LABELS + TYPOLOGY_AREAS + TYPOLOGY_METRICS
    fields = {
        name: Field(position)
        for position, name in enumerate(columns, FIRST_TYPOLOGY_COLUMN)
    }
    records = read_records(
        load.texts("building_typology"), TYPOLOGY_DIALECT, fields
    ).select(
        F.col("source").alias("file_path"), F.col("line_no").alias("row_no"), *columns
    )
    filled = fill_nulls(
        load.shared(records),
        Series(["file_path"], "row_no", chunk_size=10_000),
        columns,
        "before",
        "after",
    )
    variants = filled.withColumns(
        {name: number(name) for name in TYPOLOGY_AREAS + TYPOLOGY_METRICS}
    )
    load.replace(TYPOLOGY, _decode_variants(variants))


def building_master_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return metered buildings with their address, district and power, water and heat totals."""
    return load_into(spark, landing_dir, target, load_buildings).read(BUILDINGS)


def building_meter_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return hourly power, water, heat and outdoor temperature per building."""
    return load_into(spark, landing_dir, target, load_meters).read(METERS)


def heat_density_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each building's heat demand, footprint area, centroid and heat density."""
    return (
        load_into(spark, landing_dir, target, load_heat_density)
        .read(HEAT_DENSITY)
        .drop("geometry")
    )


def building_reprojection(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the reprojected footprints and return each one's vertex count and bounding box in degrees."""
    footprints = load_into(spark, landing_dir, target, load_footprints).read(FOOTPRINTS)
    coordinates = footprints.withColumns(
        {
            "lon": F.transform(vertices("geometry"), lambda vertex: vertex[0]),
            "lat": F.transform(vertices("geometry"), lambda vertex: vertex[1]),
        }
    )
    return coordinates.select(
        "file_path",
        "building_id",
        F.size("lon").alias("n_vertices"),
        F.array_min("lon").alias("min_lon"),
        F.array_max("lon").alias("max_lon"),
        F.array_min("lat").alias("min_lat"),
        F.array_max("lat").alias("max_lat"),
    )


def building_typology_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each building variant's ID, renovation state, heating type, years, areas and energy metrics."""
    variants = load_into(spark, landing_dir, target, load_typology).read(TYPOLOGY)
    derived_columns = ("type_id", "renovation", "heating", "year_from", "year_to")
    metrics = F.array(*TYPOLOGY_METRICS).alias("figures")
    return variants.select(
        "file_path", "row_no", *derived_columns, *TYPOLOGY_AREAS, metrics
    )

"""Aggregates by region or map tile: installed capacity, charging devices, heat demand and degree days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.buildings import read_footprint_collections
from wattlake.datasets.regions import with_district
from wattlake.datasets.registers import chargers, field, parse_unit_records
from wattlake.datasets.weather import (
    LOCATION_COLUMNS,
    deduplicate_grid,
    map_locations_to_regions,
    read_rounded_grid,
)
from wattlake.functions.geometry import area_and_centroid
from wattlake.functions.numbers import number
from wattlake.functions.times import day_of
from wattlake.functions.units import (
    KWH_PER_MWH,
    SQUARE_METRES_PER_HECTARE,
    ZERO_CELSIUS_IN_KELVIN,
)
from wattlake.sources.archives import read_xml_members
from wattlake.sources.documents import read_features
from wattlake.sources.landing import Landing, usable

RENEWABLE_UNITS = ("EinheitenSolar", "EinheitenWind")
TILE_SIZES_METRES = (100, 1000, 10_000)
# Degree-day parameters as defined in European statistics, in degrees Celsius: the daily mean
# threshold for heating or cooling, and the indoor base temperature used for the difference.
HEATING_LIMIT, HEATED_TO = 15, 18
COOLING_LIMIT, COOLED_TO = 24, 21


def register_capacity_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the count and capacity of registered solar and wind units in operation per district."""
    landing = Landing(spark, landing_dir)
    shards = read_xml_members(
        landing.binaries("unit_register"),
        rf"(?:{'|'.join(RENEWABLE_UNITS)})(?:_.*)?\.xml",
    )
    records = (
        parse_unit_records(shards)
        .filter(field("DatumEndgueltigeStilllegung").isNull())
        .select(
            "table_name",
            field("EinheitMastrNummer").alias("unit"),
            number(field("Laengengrad")).alias("longitude"),
            number(field("Breitengrad")).alias("latitude"),
            number(field("Bruttoleistung")).alias("kw"),
        )
    )
    unit_keys = ["table_name", "unit", *LOCATION_COLUMNS]
    units = (
        records.dropna(subset=unit_keys)
        .groupBy(*unit_keys)
        .agg(F.max("kw").alias("kw"))
    )
    return (
        with_district(landing, units)
        .groupBy("nuts3", "table_name")
        .agg(F.count("*").alias("n_units"), F.sum("kw").alias("capacity_kw"))
    )


def chargers_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the public charging devices, charge points and rated power added per district and year.

    Records are deduplicated by id and location, keeping the earliest date and the maximum of each metric.
    """
    landing = Landing(spark, landing_dir)
    device_keys = ["charger_id", *LOCATION_COLUMNS]
    devices = (
        chargers(usable(landing.latin1_texts("charger_register")))
        .dropna(subset=device_keys)
        .groupBy(*device_keys)
        .agg(
            F.year(F.min("commissioned_on")).alias("year"),
            F.max("charge_points").alias("charge_points"),
            F.max("rated_kw").alias("rated_kw"),
        )
    )
    return (
        with_district(landing, devices)
        .groupBy("nuts3", "year")
        .agg(
            F.count("*").alias("n_devices"),
            *(F.sum(name).alias(name) for name in ("charge_points", "rated_kw")),
        )
    )


def heat_demand_tiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate building heat demand into 100 m, 1 km and 10 km square tiles for siting heat networks.

    Each building is counted once, in the tile containing its centroid. Tiles are keyed by their south-west corner.
    """
    buildings = read_features(
        read_footprint_collections(Landing(spark, landing_dir))
    ).filter("geometry is not null")
    centroids = buildings.select(
        "building_id", "heat_kwh", area_and_centroid("geometry").alias("centre")
    ).distinct()

    def tile_origin(axis: str) -> Column:
        # Round to the millimetre so floating-point error cannot move a centroid on a tile edge to another tile.
        return F.try_multiply(
            F.floor(F.round(f"centre.{axis}", 3) / F.col("tile_m")), "tile_m"
        )

    exploded = centroids.withColumn("tile_m", F.explode(F.lit(list(TILE_SIZES_METRES))))
    tiles = exploded.groupBy(
        "tile_m", tile_origin("x").alias("easting"), tile_origin("y").alias("northing")
    ).agg(F.count("*").alias("n_buildings"), F.try_sum("heat_kwh").alias("heat_kwh"))
    hectares = F.col("tile_m") * F.col("tile_m") / SQUARE_METRES_PER_HECTARE
    return tiles.withColumn(
        "mwh_per_hectare", F.col("heat_kwh") / KWH_PER_MWH / hectares
    )


def region_degree_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return mean temperature and heating and cooling degree days per region (all NUTS levels) and UTC day.

    Degree days are computed per location from the mean of its available hours, then averaged over the region.
    """
    landing = Landing(spark, landing_dir)
    grid = read_rounded_grid(landing)
    # Round so floating-point error cannot flip the comparison for a mean exactly on a threshold.
    daily_means = (
        deduplicate_grid(grid.filter("t2m is not null"))
        .groupBy(*LOCATION_COLUMNS, day_of("valid_time").alias("day"))
        .agg(F.round(F.avg("t2m") - ZERO_CELSIUS_IN_KELVIN, 10).alias("celsius"))
    )
    celsius = F.col("celsius")
    return (
        daily_means.join(map_locations_to_regions(landing, grid), LOCATION_COLUMNS)
        .groupBy("nuts_id", "day")
        .agg(
            F.count("*").alias("n_places"),
            F.avg(celsius).alias("temp_c"),
            F.avg(
                F.when(celsius <= HEATING_LIMIT, HEATED_TO - celsius).otherwise(0.0)
            ).alias("heating_degree_days"),
            F.avg(
                F.when(celsius >= COOLING_LIMIT, celsius - COOLED_TO).otherwise(0.0)
            ).alias("cooling_degree_days"),
        )
    )

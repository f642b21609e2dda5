"""Electricity market lookup tables: areas, borders and production types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.power import merge_lookup_table, normalize_label, production_type
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.loading import Load, load_into
from wattlake.session import create_literal_df
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table

HEADERS = Table("series_headers", key=("area", "dataset", "column_label"))
AREA_MASTER = Table("area_master", key=("area",))
NEIGHBOURS = Table("neighbours", key=("from_area", "to_area"))
AREA_TYPES = Table("area_production_types", key=("area", "production_type"))
PRODUCTION_TYPES = Table("production_types", key=("code",))

# The production types of the European electricity market, in the order of their codes B01 to B20.
PRODUCTION_TYPE_NAMES = (
    "Biomass",
    "Fossil Brown coal/Lignite",
    "Fossil Coal-derived gas",
    "Fossil Gas",
    "Fossil Hard coal",
    "Fossil Oil",
    "Fossil Oil shale",
    "Fossil Peat",
    "Geothermal",
    "Hydro Pumped Storage",
    "Hydro Run-of-river and poundage",
    "Hydro Water Reservoir",
    "Marine",
    "Nuclear",
    "Other renewable",
    "Solar",
    "Waste",
    "Wind Offshore",
    "Wind Onshore",
    "Other",
)


def listed_areas(landing: Landing) -> DataFrame:
    """Return the areas listed in the master data."""
    areas = landing.table("master_data").filter("kind = 'area'")
    return areas.select(
        F.col("code").alias("area"), "eic_code", "area_name", "time_zone"
    )


def load_lookups(load: Load) -> None:
    """Overwrite the lookup tables for areas, neighbouring area pairs (both directions) and production types."""
    type_rows = [
        (f"B{index:02}", name) for index, name in enumerate(PRODUCTION_TYPE_NAMES, 1)
    ]
    types_df = create_literal_df(load.spark, type_rows, "code string, name string")
    load.replace(
        PRODUCTION_TYPES,
        types_df.withColumn("production_type", normalize_label("name")),
    )

    if arrivals := load.arrivals(HEADERS, "power_series", time=None):
        merge_lookup_table(load, HEADERS, arrivals.unseen.select(*HEADERS.key))
    headers = load.staged().read(HEADERS)
    generation = headers.filter("dataset = 'generation'")
    load.replace(
        AREA_TYPES,
        generation.select(
            "area", production_type(normalize_label("column_label"))
        ).distinct(),
    )
    flows = headers.filter("dataset = 'crossborder_flows' and area != column_label")
    borders = flows.select("area", "column_label").union(
        flows.select("column_label", "area")
    )
    load.replace(NEIGHBOURS, borders.toDF(*NEIGHBOURS.key).distinct())

    master_areas = listed_areas(load.landing).select(
        F.lit(True).alias("is_listed"), "*"
    )
    observed_areas = (
        headers.select("area").union(flows.select("column_label")).distinct()
    )
    load.replace(
        AREA_MASTER,
        observed_areas.join(master_areas, "area", "full").fillna(False, "is_listed"),
    )


def area_master_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the lookup tables and return each area with its name, time zone, neighbours and production types."""
    dataset = load_into(spark, landing_dir, target, load_lookups)
    entries = union_with_schema_merge(
        [
            dataset.read(NEIGHBOURS).withColumnRenamed("from_area", "area"),
            dataset.read(AREA_TYPES),
        ]
    )

    def concat_distinct(name: str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(name)), ",")

    aggregations = {
        "neighbours": concat_distinct("to_area"),
        "production_types": concat_distinct("production_type"),
    }
    by_area = entries.groupBy("area").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        dataset.read(AREA_MASTER)
        .join(by_area, "area", "left")
        .fillna("", list(aggregations))
    )

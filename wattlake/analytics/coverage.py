"""Spatial coverage of datasets, for the registry map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.power import parse_geolocated_plants
from wattlake.datasets.regions import REGIONS, read_geometries, regions
from wattlake.datasets.registers import field, parse_unit_records
from wattlake.datasets.weather import read_rounded_grid
from wattlake.functions.geometry import (
    GEOMETRY_SCHEMA,
    area_and_centroid,
    polygon_wkt,
    ring_length,
    vertices,
)
from wattlake.functions.numbers import number
from wattlake.operators.hulls import concave_hulls, convex_hulls
from wattlake.operators.keys import earliest
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.loading import Load
from wattlake.session import materialize, create_literal_df
from wattlake.sources.archives import read_xml_members
from wattlake.sources.delimited import CSV, Field, read_headers, read_records
from wattlake.sources.landing import Landing, usable
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.registry import upsert_fields
from wattlake.warehouse.store import Dataset

# How tightly concave hulls fit their points; see :func:`wattlake.operators.hulls.concave_hulls`.
CONCAVITY = 0.5
COORDINATE_COLUMNS = (("longitude", "latitude"), ("lon", "lat"))
REGISTER_COORDINATE_COLUMNS = ("Laengengrad", "Breitengrad")
CODE_COLUMNS = ("country", "nuts_id", "nuts3")


def _explode_vertices(geometries: DataFrame) -> DataFrame:
    return geometries.select(
        F.explode(vertices("geometry")).alias("vertex")
    ).selectExpr("vertex[0]", "vertex[1]")


def coverage_points(landing: Landing) -> DataFrame:
    """Return the distinct ``x``, ``y`` points of each spatial dataset, labelled with its ``name``."""
    points = {
        "weather": read_rounded_grid(landing).select("longitude", "latitude"),
        "plants": parse_geolocated_plants(usable(landing.texts("plant_list"))).select(
            "lon", "lat"
        ),
        "regions": _explode_vertices(read_geometries(landing, "layer = 'nuts'")),
    }
    return union_with_schema_merge(
        df.toDF("x", "y").withColumn("name", F.lit(name)) for name, df in points.items()
    ).distinct()


def _summarize_coverage(points: DataFrame, hulls: DataFrame) -> DataFrame:
    area = F.when(
        F.col("ring").isNotNull(), area_and_centroid(F.array(F.array("ring")))["area"]
    )
    return (
        points.groupBy("name")
        .count()
        .join(hulls, "name")
        .select(
            F.col("name").alias("dataset"),
            F.col("count").alias("n_points"),
            F.coalesce(area, F.lit(0.0)).alias("hull_area"),
            F.coalesce(ring_length("ring"), F.lit(0.0)).alias("hull_perimeter"),
            polygon_wkt("ring").alias("hull_wkt"),
        )
    )


def coverage_convex_hull(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the convex hull of each dataset's points, with its area and perimeter in degrees."""
    points = materialize(coverage_points(Landing(spark, landing_dir)))
    return _summarize_coverage(points, convex_hulls(points))


def coverage_concave_hull(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the concave hull of each dataset's points for the registry map."""
    points = materialize(coverage_points(Landing(spark, landing_dir)))
    return _summarize_coverage(points, concave_hulls(points, CONCAVITY))


def _extract_points(df: DataFrame) -> list[DataFrame]:
    """Extract points from a table's coordinate columns and geometry vertices."""
    point_dfs = [
        df.select(*pair)
        for pair in COORDINATE_COLUMNS
        if {(name, "double") for name in pair} <= set(df.dtypes)
    ]
    if {(name, "string") for name in REGISTER_COORDINATE_COLUMNS} <= set(df.dtypes):
        point_dfs.append(df.select(*map(number, REGISTER_COORDINATE_COLUMNS)))
    if ("geometry", GEOMETRY_SCHEMA) in df.dtypes:
        point_dfs.append(_explode_vertices(df))
    return point_dfs


def _extract_region_codes(df: DataFrame) -> list[DataFrame]:
    """Extract region codes from a table's code columns and from two-letter names of double columns."""
    code_dfs = [
        df.select(name) for name in CODE_COLUMNS if (name, "string") in df.dtypes
    ]
    if header_codes := [
        (name.upper(),)
        for name, dtype in df.dtypes
        if len(name) == 2 and dtype == "double"
    ]:
        code_dfs.append(create_literal_df(df.sparkSession, header_codes, "code string"))
    return code_dfs


def _vertices_for_codes(codes: DataFrame, geometries: DataFrame) -> DataFrame:
    """Join region codes to geometries on ``code`` and return the vertices for each dataset ``name``."""
    matched = codes.join(geometries, "code").select(
        "name", F.explode(vertices("geometry")).alias("vertex")
    )
    return matched.selectExpr("name", "vertex[0] as x", "vertex[1] as y")


def stored_coverage(catalog: Catalog) -> DataFrame:
    """Compute the concave hull of every cataloged dataset with coordinates or geometries in degrees.

    Datasets with neither fall back to the stored geometries of the region codes they reference.
    """
    tables = [(entry, catalog.read(entry)) for entry in catalog.tables()]
    dataset_points = [
        (entry.dataset, points)
        for entry, df in tables
        for points in _extract_points(df)
    ]
    point_dfs = [
        points.toDF("x", "y").withColumn("name", F.lit(dataset))
        for dataset, points in dataset_points
    ]
    code_dfs = [
        codes.toDF("code").withColumn("name", F.lit(entry.dataset))
        for entry, df in tables
        if entry.dataset not in dict(dataset_points)
        for codes in _extract_region_codes(df)
    ]
    geometry_dfs = [
        df.selectExpr("nuts_id as code", "geometry")
        for entry, df in tables
        if entry.table == REGIONS
    ]
    if code_dfs and geometry_dfs:
        point_dfs.append(
            _vertices_for_codes(
                union_with_schema_merge(code_dfs).distinct(),
                union_with_schema_merge(geometry_dfs),
            )
        )
    points = union_with_schema_merge(
        [
            create_literal_df(catalog.spark, [], "x double, y double, name string"),
            *point_dfs,
        ]
    )
    valid_points = materialize(
        points.filter("abs(x) <= 180 and abs(y) <= 90").distinct()
    )
    return _summarize_coverage(valid_points, concave_hulls(valid_points, CONCAVITY))


def _landed_country_codes(landing: Landing) -> DataFrame:
    """Return the distinct country codes in the national capacity records and the capacity factor headers."""
    countries = read_records(
        usable(landing.texts("national_capacity")), CSV, {"code": Field("country")}
    )
    headers = read_headers(usable(landing.texts("capacity_factor"))).select(
        F.explode("header").alias("label")
    )
    header_codes = headers.filter("label != 'time'").select(
        F.substring_index(F.upper("label"), "_", 1).alias("code")
    )
    codes = {"national_capacity": countries, "capacity_factor": header_codes}
    return (
        union_with_schema_merge(
            df.select(F.lit(name).alias("name"), "code") for name, df in codes.items()
        )
        .dropna()
        .distinct()
    )


def registry_outline_refresh(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert concave hulls of the two country-level datasets, unit register and metered buildings into the registry.

    Codes without a matching geometry are reported in the ``rejected`` table alongside the registry.
    """
    landing = Landing(spark, landing_dir)
    geometries = read_geometries(landing, "layer = 'nuts'").withColumnRenamed(
        "area_code", "code"
    )
    codes = materialize(_landed_country_codes(landing))
    units = parse_unit_records(read_xml_members(landing.binaries("unit_register")))
    dataset_points = {
        "unit_register": units.select(
            *(number(field(name)) for name in REGISTER_COORDINATE_COLUMNS)
        ),
        "buildings": landing.table("master_data")
        .filter("kind = 'building'")
        .select("lon", "lat"),
    }
    point_dfs = [
        df.toDF("x", "y").withColumn("name", F.lit(name))
        for name, df in dataset_points.items()
    ]
    points = materialize(
        union_with_schema_merge([*point_dfs, _vertices_for_codes(codes, geometries)])
        .dropna()
        .distinct()
    )
    coverage = _summarize_coverage(points, concave_hulls(points, CONCAVITY))

    with Load(landing, Dataset.open_or_scratch(spark, target)) as load:
        unmatched = codes.join(geometries, "code", "left_anti").withColumnRenamed(
            "code", "source"
        )
        load.report(F.col("name"), unmatched, "code without a shape")
    upsert_fields(
        load.result,
        coverage.selectExpr("dataset as schema_name", "hull_wkt as coverage_wkt"),
    )
    match_counts = (
        codes.join(geometries, "code", "left_semi")
        .groupBy(F.col("name").alias("dataset"))
        .count()
    )
    n_codes = F.coalesce("count", F.lit(0)).alias("n_codes")
    return coverage.join(match_counts, "dataset", "left").select(
        "dataset", n_codes, "n_points", "hull_area", "hull_wkt"
    )


def country_column_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Map the solar capacity factor country columns to country centroids, numbering unmatched codes last."""
    landing = Landing(spark, landing_dir)
    files = usable(landing.texts("capacity_factor")).filter(
        F.col("source").startswith("solar/")
    )
    headers = read_headers(files).select(
        F.explode(F.transform("header", F.lower)).alias("country_code")
    )
    codes = headers.filter(F.col("country_code").rlike(r"^[a-z]{2}\z")).distinct()
    countries = earliest(regions(landing, "levl_code = 0"), ["cntr_code"], "shape_id")
    # There are at most 676 two-letter codes, so an unpartitioned window is safe.
    position = F.row_number().over(
        Window.orderBy(F.col("nuts_id").isNull(), "country_code")
    )
    joined = codes.join(
        countries, F.upper("country_code") == F.col("cntr_code"), "left"
    )
    return joined.select(
        "country_code", position.alias("position"), "nuts_id", "longitude", "latitude"
    )

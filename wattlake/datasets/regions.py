"""Statistical regions (NUTS), postcodes and the mapping between them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.geometry import area_and_centroid, parse_geometry
from wattlake.operators.keys import earliest
from wattlake.operators.spatial import with_first_shape
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.session import materialize, spread
from wattlake.sources.delimited import Dialect, Field, read_records
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table

REGIONS = Table("regions")
POSTCODES = Table("postcodes", lookup=("code",))

NO_REGION = "x"
POSTCODE_DIALECT = Dialect(separator=";", quote="'")
POSTCODE_FIELDS = {"code": Field("CODE"), "nuts3": Field("NUTS3")}


def read_geometries(landing: Landing, condition: str | Column) -> DataFrame:
    """Read the landed shapes that match ``condition`` and parse their GeoJSON into ``geometry``."""
    shapes = spread(landing.table("area_shapes").filter(condition), "shape_id")
    return shapes.withColumn(
        "geometry", F.explode(F.array(parse_geometry("geojson")))
    ).drop("geojson")


def regions(landing: Landing, condition: str = "true") -> DataFrame:
    """Return NUTS regions with their area in square degrees, area centroid and geometry."""
    shapes = read_geometries(landing, f"layer = 'nuts' and ({condition})")
    return shapes.withColumn("measures", area_and_centroid("geometry")).select(
        "shape_id",
        F.col("area_code").alias("nuts_id"),
        "levl_code",
        "cntr_code",
        F.col("measures.area").alias("area_deg2"),
        F.col("measures.x").alias("longitude"),
        F.col("measures.y").alias("latitude"),
        "area_name",
        "geometry",
    )


def with_district(landing: Landing, points: DataFrame) -> DataFrame:
    """Add ``nuts3``, the first district containing each point, or ``x`` if none does. Rows must be distinct."""
    districts = read_geometries(
        landing, "layer = 'nuts' and levl_code = 3"
    ).withColumnRenamed("area_code", "nuts3")
    return with_first_shape(points, districts, "nuts3", ["shape_id"], NO_REGION)


@load_once(REGIONS)
def load_regions(load: Load) -> None:
    """Overwrite the regions table with all NUTS levels."""
    load.replace(REGIONS, regions(load.landing))


def parse_postcode_mappings(files: DataFrame) -> DataFrame:
    """Parse postcode lists into ``code`` and ``nuts3`` (district) columns."""
    return read_records(files, POSTCODE_DIALECT, POSTCODE_FIELDS).select(
        *POSTCODE_FIELDS
    )


@load_once(POSTCODES)
def load_postcodes(load: Load) -> None:
    """Overwrite the postcodes table, including NUTS levels 1-3 and, for Germany, the district centroid."""
    districts = regions(
        load.landing, "levl_code = 3 and cntr_code = 'DE'"
    ).withColumnRenamed("nuts_id", "nuts3")
    centroids = materialize(
        earliest(districts, ["nuts3"], "shape_id").select(
            "nuts3", "longitude", "latitude"
        )
    )
    postcodes = (
        parse_postcode_mappings(load.texts("postcode_list"))
        .distinct()
        .join(centroids, "nuts3", "left")
    )
    parent_levels = (
        F.substring("nuts3", 1, 4).alias("nuts2"),
        F.substring("nuts3", 1, 3).alias("nuts1"),
    )
    load.replace(
        POSTCODES,
        postcodes.select("code", "nuts3", *parent_levels, "longitude", "latitude"),
    )


def region_centroid_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each region with its area and centroid."""
    return (
        load_into(spark, landing_dir, target, load_regions)
        .read(REGIONS)
        .drop("area_name", "geometry")
    )


def postcode_region_map(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return each postcode-district pair with its parent regions and district centroid."""
    return load_into(spark, landing_dir, target, load_postcodes).read(POSTCODES)

"""Readers that parse JSON, XML and GeoJSON documents with an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.geometry import GEOJSON_GEOMETRY_SCHEMA, geometry_of
from wattlake.operators.reshape import explode_distributed
from wattlake.session import spread


def read_documents(downloads_df: DataFrame, content: Column) -> DataFrame:
    """Parse each download's payload into ``content``, returning one row per download.

    Truncated downloads, error pages and documents missing the expected field get null content
    and a reason in ``rejected``.
    """
    raw_df = spread(downloads_df, "source").withColumn(
        "payload", F.ltrim("payload", F.lit("\N{BYTE ORDER MARK}"))
    )
    # Wrapping the content in a generator blocks predicate pushdown, so it is parsed only once.
    parsed_df = raw_df.withColumn("content", F.explode(F.array(content))).drop(
        "payload"
    )
    return parsed_df.withColumn(
        "rejected", F.when(F.col("content").isNull(), "unreadable document")
    )


def json_member(name: str, schema: str) -> Column:
    """Parse a top-level field of the JSON object in ``payload``."""
    return F.from_json("payload", f"`{name}` {schema}")[name]


def json_list(element_schema: str) -> Column:
    """Parse ``payload`` as a JSON array of objects."""
    return F.from_json("payload", f"array<struct<{element_schema}>>")


def xml_rows(tag: str, row_schema: str) -> Column:
    """Parse the ``tag`` children of the XML root in ``payload``. Attribute names are prefixed with ``_``."""
    return F.from_xml("payload", f"`{tag}` array<struct<{row_schema}>>")[tag]


def geojson_features(properties_schema: str) -> Column:
    """Parse the features of the GeoJSON FeatureCollection in ``payload``."""
    feature_schema = f"struct<properties struct<{properties_schema}>, geometry {GEOJSON_GEOMETRY_SCHEMA}>"
    return json_member("features", f"array<{feature_schema}>")


def read_features(collections_df: DataFrame) -> DataFrame:
    """Explode ``geojson_features`` documents into one row per feature with its source, properties and ``geometry``."""

    def parse_feature(feature: Column) -> Column:
        return feature.withField("geometry", geometry_of(feature["geometry"]))

    docs_df = collections_df.select("source", "content")
    features_df = explode_distributed(
        docs_df,
        "content",
        key="source",
        into=("position", "feature"),
        parse=parse_feature,
    )
    return features_df.select("source", "feature.properties.*", "feature.geometry")

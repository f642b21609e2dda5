"""Looking over the whole warehouse: sizes, time spans, location columns, broken keys and failed downloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics.coverage import stored_coverage
from wattlake.datasets import gas, power, registers, weather
from wattlake.operators.keys import repartition_by_key, find_violating_keys
from wattlake.operators.profiles import key_summary, time_extents
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import LEDGERS
from wattlake.plans.loading import load_into
from wattlake.session import run_in_parallel, create_literal_df
from wattlake.sources.landing import (
    API_RESPONSES,
    BINARY_FILES,
    TEXT_FILES,
    Landing,
    is_failed_download,
)
from wattlake.warehouse.catalog import Catalog, CatalogEntry
from wattlake.warehouse.registry import REGISTRY, merge_descriptions, upsert_fields
from wattlake.warehouse.store import Dataset, Table, Transaction

REGISTRY_DATASET = "public"
LANDED_DATASETS = {
    "gas": ("gas_flows",),
    "households": ("meter_readings",),
    "weather": ("weather_grid", "area_shapes"),
    "power": ("power_series", "auctions", "auction_bids"),
    "public": ("registry_updates", "market_rates"),
}
DECLARED_KEYS = {
    "gas_flows": gas.READING_KEY,
    "meter_readings": ("lclid", "read_at"),
    "weather_grid": weather.GRID_KEY,
    "power_series": power.CELL_KEY,
}
# English and German prefixes of location column names.
LOCATION_COLUMN_PATTERN = "^(?:[Ll]at|[Ll]aen|[Ll]än|[Gg]eo|[Ll]and|[Cc]ountry)"


def mirror_landed_tables(landing: Landing) -> Catalog:
    """Copy the landing tables unchanged into scratch datasets and publish them to the catalog."""
    catalog = Catalog.scratch(landing.spark)

    def mirror_dataset(name: str) -> None:
        with Transaction(Dataset.scratch(landing.spark)) as transaction:
            for table in LANDED_DATASETS[name]:
                transaction.replace(Table(table), landing.table(table))
        catalog.publish(name, transaction.result)

    run_in_parallel(landing.spark, mirror_dataset, LANDED_DATASETS)
    return catalog


def _data_tables(catalog: Catalog) -> list[CatalogEntry]:
    return [entry for entry in catalog.tables() if entry.table not in LEDGERS]


def refresh_statistics(catalog: Catalog, registry: Dataset, today: date) -> Dataset:
    """Upsert each cataloged dataset's table count, row count, size and load date into the registry."""
    entries = _data_tables(catalog)
    if not entries:
        return registry
    table_stats = union_with_schema_merge(
        catalog.read(entry).agg(
            F.lit(entry.dataset).alias("schema_name"),
            F.count("*").alias("n_rows"),
            F.lit(size).alias("size_bytes"),
        )
        for entry, size in zip(
            entries, run_in_parallel(catalog.spark, catalog.size_bytes, entries)
        )
    )
    dataset_stats = table_stats.groupBy("schema_name").agg(
        F.count("*").cast("int").alias("n_tables"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("size_bytes").alias("size_bytes"),
        F.lit(today).alias("crawl_date"),
    )
    return upsert_fields(registry, dataset_stats)


def refresh_registry(
    landing: Landing, store: str, today: date, prefix: str = ""
) -> Dataset:
    """Update a store's registry with the landed descriptions and each dataset's statistics and spatial coverage."""
    spark = landing.spark
    registry = merge_descriptions(
        Dataset.open(spark, f"{store}/{REGISTRY_DATASET}"),
        landing.table("registry_updates"),
    )
    catalog = Catalog.of_store(spark, store, prefix)
    coverage = stored_coverage(catalog).selectExpr(
        "dataset as schema_name", "hull_wkt as coverage_wkt"
    )
    registry = refresh_statistics(catalog, upsert_fields(registry, coverage), today)
    catalog.publish(REGISTRY_DATASET, registry)
    return registry


def temporal_extents(catalog: Catalog) -> DataFrame:
    """Return the range of each timestamp column in the catalog, plus an OVERALL row per dataset with timestamps."""
    schema = "schema_name string, table_name string, column_name string, min_time timestamp_ntz, max_time timestamp_ntz"
    table_extents = [
        time_extents(df).withColumns(
            {"schema_name": F.lit(entry.dataset), "table_name": F.lit(entry.table.name)}
        )
        for entry, df in (
            (entry, catalog.read(entry)) for entry in _data_tables(catalog)
        )
        if any(dtype.startswith("timestamp") for _, dtype in df.dtypes)
    ]
    group_columns = ["schema_name", "table_name", "column_name"]
    grouped = union_with_schema_merge(
        [create_literal_df(catalog.spark, [], schema), *table_extents]
    ).groupingSets([group_columns, group_columns[:1]], *group_columns)
    extents = grouped.agg(
        F.min("min_time").alias("min_time"), F.max("max_time").alias("max_time")
    )
    return extents.filter("table_name is not null or min_time is not null").fillna(
        "OVERALL"
    )


def find_columns(catalog: Catalog, pattern: str) -> DataFrame:
    """For each table with source-derived columns, count the column labels and list those matching ``pattern``."""
    matching_labels = F.collect_set(
        F.when(F.col("label").rlike(pattern), F.col("label"))
    )
    return (
        catalog.columns()
        .filter("label is not null")
        .groupBy("table_name")
        .agg(
            F.countDistinct("label").cast("int").alias("n_columns"),
            F.nullif(F.array_join(F.array_sort(matching_labels), ","), F.lit("")).alias(
                "matches"
            ),
        )
    )


def find_key_violations(landing: Landing, table: str) -> DataFrame:
    """Return the null or duplicate keys of a landed time series table for inspection."""
    key = DECLARED_KEYS[table]
    return find_violating_keys(repartition_by_key(landing.table(table), key), key)


def dataset_statistics_refresh(
    spark: SparkSession, landing_dir: str, today: date = date(2024, 5, 1)
) -> DataFrame:
    """Return each dataset's table count, row count and storage size, as written to the registry."""
    registry = refresh_statistics(
        mirror_landed_tables(Landing(spark, landing_dir)), Dataset.scratch(spark), today
    )
    return registry.read(REGISTRY).select(
        "schema_name", "n_tables", "n_rows", "size_bytes", "crawl_date"
    )


def temporal_extent_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the time range of every timestamp column in every table, and of each dataset overall."""
    return temporal_extents(mirror_landed_tables(Landing(spark, landing_dir)))


def catalog_column_search(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the unit and charger registers and find the location columns in their tables."""
    catalog = Catalog.scratch(spark)
    dataset = load_into(
        spark, landing_dir, target, registers.load_units, registers.load_charger_sheets
    )
    catalog.publish("registers", dataset)
    return find_columns(catalog, LOCATION_COLUMN_PATTERN)


def key_violation_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the null, duplicate and conflicting keys in each landed time series table."""
    landing = Landing(spark, landing_dir)
    return union_with_schema_merge(
        key_summary(landing.table(name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in DECLARED_KEYS.items()
    )


def download_health_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report each feed's download volume and the number of sources whose latest download is empty or an error page."""
    landing = Landing(spark, landing_dir)
    metrics = (
        F.octet_length("payload").alias("size"),
        is_failed_download().alias("failed"),
    )
    downloads = union_with_schema_merge(
        landing.downloads(log).select(
            "feed", "source", "serial", "fetched_at", *metrics
        )
        for log in (TEXT_FILES, BINARY_FILES, API_RESPONSES)
    )
    source_stats = downloads.groupBy("feed", "source").agg(
        F.count("*").alias("n_downloads"),
        F.max_by("failed", "serial").alias("failed"),
        F.max_by("size", "serial").alias("size"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return source_stats.groupBy("feed").agg(
        F.sum("n_downloads").alias("n_downloads"),
        F.count("*").alias("n_sources"),
        F.count_if("failed").alias("n_failed_sources"),
        F.sum("size").alias("current_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

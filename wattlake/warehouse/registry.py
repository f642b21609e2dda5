"""Dataset registry: one row per dataset with its description, size and geographic coverage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.times import (
    TIME_PATTERN,
    ISO_DATE_PATTERN,
    day_of,
    iso_date,
    iso_time,
    moment,
)
from wattlake.operators.keys import latest
from wattlake.session import create_literal_df
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Dataset, Table, Transaction

REGISTRY = Table("registry", key=("schema_name",))

TEXT_FIELDS = ("data_source", "license", "description", "contact")
DESCRIPTION_FIELDS = (
    "schema_name",
    "crawl_date",
    "data_date",
    *TEXT_FIELDS,
    "temporal_start",
    "temporal_end",
)
SCHEMA = (
    "schema_name string, crawl_date date, data_date date, data_source string, license string, "
    "description string, contact string, temporal_start timestamp_ntz, temporal_end timestamp_ntz, "
    "version struct<submitted_at: timestamp_ntz, update_id: bigint>, "
    "n_tables int, n_rows bigint, size_bytes bigint, coverage_wkt string"
)


def upsert_fields(
    dataset: Dataset, updates_df: DataFrame, only_if: Column | None = None
) -> Dataset:
    """Upsert registry entries, updating only the columns present in ``updates_df``.

    ``only_if`` is an optional update condition that can reference the ``new`` and ``old`` aliases.
    """
    existing_df = (
        dataset.read(REGISTRY)
        if REGISTRY in dataset
        else create_literal_df(dataset.spark, [], SCHEMA)
    )
    joined_df = existing_df.alias("old").join(
        updates_df.withColumn("sent", F.lit(True)).alias("new"), "schema_name", "full"
    )
    should_update = F.col("sent") if only_if is None else F.col("sent") & only_if

    def merge_column(name: str) -> Column:
        old_value = F.col(f"old.{name}")
        return (
            F.when(should_update, F.col(f"new.{name}")).otherwise(old_value)
            if name in updates_df.columns
            else old_value
        ).alias(name)

    with Transaction(dataset) as transaction:
        transaction.replace(
            REGISTRY,
            joined_df.select(
                "schema_name", *map(merge_column, existing_df.columns[1:])
            ),
        )
    return transaction.result


def merge_descriptions(dataset: Dataset, updates_df: DataFrame) -> Dataset:
    """Merge a batch of descriptions submitted by loaders into the registry.

    The latest description of a dataset overwrites every descriptive field, even with nulls. The
    registry tracks its version, so the merge is idempotent and batches may arrive out of order.
    """
    datetime_pattern = f"{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?"
    versioned_df = updates_df.withColumn(
        "version", F.struct("submitted_at", "update_id")
    )
    descriptions_df = latest(versioned_df, ["schema_name"], "version").withColumns(
        {
            "crawl_date": day_of("submitted_at"),
            "data_date": F.coalesce(iso_date("data_date"), day_of("submitted_at")),
            "temporal_start": iso_time("temporal_start", datetime_pattern),
            "temporal_end": iso_time("temporal_end", datetime_pattern),
        }
    )
    is_newer = F.expr("old.version is null or new.version > old.version")
    return upsert_fields(
        dataset,
        descriptions_df.select(*DESCRIPTION_FIELDS, "version"),
        only_if=is_newer,
    )


def dataset_registry_upsert(
    spark: SparkSession,
    landing_dir: str,
    second_batch_from: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Merge all landed updates in two batches and return each dataset's current description."""
    updates_df = Landing(spark, landing_dir).table("registry_updates")
    in_first_batch = F.col("submitted_at") < moment(second_batch_from)
    dataset = merge_descriptions(
        Dataset.scratch(spark), updates_df.filter(in_first_batch)
    )
    return (
        merge_descriptions(dataset, updates_df.filter(~in_first_batch))
        .read(REGISTRY)
        .select(*DESCRIPTION_FIELDS)
    )

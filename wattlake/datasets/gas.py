"""Gas transmission network datasets: hourly readings, revisions, master data and gas storage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number
from wattlake.functions.text import empty_as_null, lookup, path_part
from wattlake.functions.times import EPOCH, iso_date, moment, add_intervals
from wattlake.operators.keys import latest, latest_full_rows
from wattlake.plans.loading import Load, load_into
from wattlake.sources.documents import json_member, read_documents
from wattlake.sources.landing import API_RESPONSES, Landing
from wattlake.warehouse.merging import merge_changes
from wattlake.warehouse.store import (
    WRITE_PARTITION_COLUMNS,
    WRITER_TASK_COLUMN,
    Dataset,
    Table,
    Transaction,
    repartition_for_write,
)
from wattlake.warehouse.wide import append_wide, read_cells

SERIES_KEY = ("indicator_name", "operatorkey", "pointkey", "directionkey")
READING_KEY = (*SERIES_KEY, "periodfrom")
INDICATOR_TABLES = {
    "Physical Flow": "physical_flow",
    "Allocation": "allocation",
    "Firm Technical": "firm_technical",
}

READINGS = Table(
    "readings",
    time="periodfrom",
    key=("table_name", "operatorkey", "pointkey", "directionkey", "periodfrom"),
    lookup=("operatorkey", "pointkey"),
    routed=True,
)
REVISED_READINGS = Table("revised_readings", time="periodfrom", key=READING_KEY)
NETWORK_LISTS = Table("network_lists", routed=True)
STORAGE = Table("storage", time="gasdaystart", grain="month", routed=True)

READING_COLUMNS = (
    "periodto",
    "operatorlabel",
    "pointlabel",
    "flow_value",
    "flowstatus",
    "itemremarks",
    "lastupdate",
)
OPTIONAL_STRING_COLUMNS = ("operatorlabel", "pointlabel", "flowstatus", "itemremarks")
STORAGE_LEVELS = ("country", "company", "location")
STORAGE_MEASURES = ("gasInStorage", "injection", "withdrawal", "inventory", "sendOut")
STORAGE_FIELDS = ("gasDayStart", "name", "code", "status", *STORAGE_MEASURES)


def get_latest_readings(flows: DataFrame, *indicators: str) -> DataFrame:
    """Return the latest version of each reading for the given indicators, even if its value is null."""
    return latest(
        flows.filter(F.col("indicator_name").isin(*indicators)),
        READING_KEY,
        "lastupdate",
    )


def indicator_table() -> Column:
    """Return the target table name for a row's indicator, or null if the indicator is not stored."""
    return lookup("indicator_name", INDICATOR_TABLES)


def _version_order() -> Column:
    """Build a single sort key for a reading's versions. On a ``lastupdate`` tie, the stored row takes precedence."""
    return add_intervals(
        (F.col("lastupdate") - moment(EPOCH)) * 2,
        (~F.col("is_new")).cast("int"),
        timedelta.resolution,
    )


def _latest_versions(both: DataFrame) -> DataFrame:
    """Keep the latest version of each reading.

    The key matches the sort order of the stored files, so deduplication and the write share one sort.
    """
    key = (
        "table_name",
        "period_start",
        *READINGS.lookup,
        READINGS.time,
        "directionkey",
        WRITER_TASK_COLUMN,
    )
    return latest_full_rows(
        repartition_for_write(READINGS, both, READINGS.lookup), key, _version_order()
    )


def _select_reading_columns(flows: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in flows.columns if name not in READING_KEY + READING_COLUMNS
    ]
    column_exprs = {
        "table_name": indicator_table(),
        **{name: empty_as_null(name) for name in OPTIONAL_STRING_COLUMNS},
    }
    readings = flows.filter(
        F.col("indicator_name").isin(*INDICATOR_TABLES)
    ).withColumns(column_exprs)
    return readings.select(*READINGS.key, *READING_COLUMNS, *extra_columns)


def merge_readings(transaction: Transaction, flows: DataFrame) -> None:
    """Upsert landed rows into the indicator tables, preserving any extra columns."""
    merge_changes(
        transaction, READINGS, _select_reading_columns(flows), _latest_versions
    )


def load_readings(load: Load) -> None:
    """Upsert newly landed flows, allocations and firm capacities, with no cutoff for late-arriving data."""
    if not (
        arrivals := load.arrivals(READINGS, "gas_flows", "periodfrom", evolving=True)
    ):
        return
    if load.only_extends(READINGS, arrivals):
        new_readings = _select_reading_columns(arrivals.unseen).withColumn(
            "is_new", F.lit(True)
        )
        load.append(READINGS, _latest_versions(new_readings).drop("is_new"))
    else:
        merge_readings(load, arrivals.unseen)


def _with_previous_version(both: DataFrame) -> DataFrame:
    def latest_value(name: str) -> Column:
        return F.max_by(name, _version_order())

    def previous_value(history_column: str, source_column: str) -> Column:
        stored_value = F.max(F.when(~F.col("is_new"), F.col(source_column)))
        return (
            F.when(latest_value("is_new"), stored_value)
            .otherwise(F.max(history_column))
            .alias(history_column)
        )

    return (
        repartition_for_write(REVISED_READINGS, both, SERIES_KEY)
        .groupBy(*READING_KEY, *WRITE_PARTITION_COLUMNS)
        .agg(
            *(
                latest_value(name).alias(name)
                for name in ("flow_value", "flowstatus", "lastupdate", "is_new")
            ),
            previous_value("previous_update", "lastupdate"),
            previous_value("previous_value", "flow_value"),
        )
    )


def merge_revisions(transaction: Transaction, flows: DataFrame) -> None:
    """Upsert late-arriving and revised readings, rewriting only the daily partitions that change.

    Each reading records the version it replaced in ``previous_update`` and
    ``previous_value``. Rows that are not newer than the stored version are ignored.
    """
    null_columns = {
        "previous_update": F.lit(None).cast("timestamp_ntz"),
        "previous_value": F.lit(None).cast("double"),
    }
    updates = flows.select(
        *READING_KEY, "flow_value", "flowstatus", "lastupdate"
    ).withColumns(null_columns)
    merge_changes(transaction, REVISED_READINGS, updates, _with_previous_version)


def load_revisions(load: Load) -> None:
    """Merge the newly landed rows of all indicators into the revised readings."""
    if arrivals := load.arrivals(REVISED_READINGS, "gas_flows", "periodfrom"):
        merge_revisions(load, arrivals.unseen)


def parse_list_pages(responses: DataFrame) -> DataFrame:
    """Parse master data pages, extracting the records of the list named in the request key into ``content``."""
    records_json = F.try_element_at(
        F.from_json("payload", "map<string, string>"), path_part("source", 1)
    )
    return read_documents(
        responses, F.from_json(records_json, "array<map<string, string>>")
    )


def load_network_lists(load: Load) -> None:
    """Overwrite the wide table for each master data list: operators, points and interconnections."""
    pages = load.accept(
        "gas_reference", parse_list_pages(load.landing.responses("gas_reference"))
    )
    records = pages.select(
        "source", F.posexplode("content").alias("index", "record")
    ).select(
        F.col("source").alias("request_key"),
        (F.col("index") + 1).alias("record_no"),
        F.lower(path_part("source", 1)).alias("table_name"),
        F.transform(F.map_keys("record"), F.lower).alias("labels"),
        F.transform(F.map_values("record"), empty_as_null).alias("cells"),
    )
    load.clear(NETWORK_LISTS)
    append_wide(load, NETWORK_LISTS, records)


def interconnection_points(dataset: Dataset) -> DataFrame:
    """Return the map coordinates of the stored interconnections."""
    return dataset.read(NETWORK_LISTS, "interconnections").select(
        "pointkey", number("pointtpmapx").alias("x"), number("pointtpmapy").alias("y")
    )


def _tree_schema(depth: int) -> str:
    children = [f"children {_tree_schema(depth - 1)}"] if depth else []
    return f"array<struct<{', '.join([f'{name} string' for name in STORAGE_FIELDS] + children)}>>"


def _flatten_descendants(parent: Column, levels: tuple[str, ...]) -> Column:
    """Flatten all descendants of ``parent`` into one array, each with its level and parent name."""

    def flatten_subtree(node: Column) -> Column:
        fields = (node[name].alias(name.lower()) for name in STORAGE_FIELDS)
        node_array = F.array(
            F.struct(
                F.lit(levels[0]).alias("level"), parent["name"].alias("parent"), *fields
            )
        )
        return (
            F.concat(node_array, _flatten_descendants(node, levels[1:]))
            if levels[1:]
            else node_array
        )

    return F.coalesce(
        F.flatten(F.transform(parent["children"], flatten_subtree)), F.array()
    )


def load_storage(load: Load) -> None:
    """Load new and refetched gas storage and LNG metrics into one table per platform and hierarchy level."""
    trees = json_member("data", _tree_schema(len(STORAGE_LEVELS)))
    changed_responses = load.changed_files(
        ["gas_storage"], STORAGE, log=API_RESPONSES
    ).select("source", "payload")
    documents = load.accept("gas_storage", read_documents(changed_responses, trees))
    roots = documents.select(
        "source",
        path_part("source", 1).alias("platform"),
        F.explode("content").alias("root"),
    )
    nodes = roots.select(
        "source",
        "platform",
        F.inline(_flatten_descendants(F.col("root"), STORAGE_LEVELS)),
    ).select(
        F.concat_ws("_", "platform", "level").alias("table_name"),
        F.col("source").alias("file_path"),
        "platform",
        "level",
        iso_date("gasdaystart").alias("gasdaystart"),
        "parent",
        "name",
        "code",
        "status",
        *(number(name.lower()).alias(name.lower()) for name in STORAGE_MEASURES),
    )
    load.append(STORAGE, nodes)


def gas_flow_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the latest version of each flow, allocation and firm capacity reading."""
    return load_into(spark, landing_dir, target, load_readings).read(READINGS)


def gas_revision_merge(
    spark: SparkSession, landing_dir: str, cutoff: datetime = datetime(2024, 4, 2)
) -> DataFrame:
    """Load the rows updated before ``cutoff``, merge in the rest and return each reading with its merge action."""
    flows = Landing(spark, landing_dir).table("gas_flows")
    is_before_cutoff = F.col("lastupdate") < moment(cutoff)
    dataset = Dataset.scratch(spark)
    for batch in (flows.filter(is_before_cutoff), flows.filter(~is_before_cutoff)):
        with Transaction(dataset) as transaction:
            merge_revisions(transaction, batch)
        dataset = transaction.result
    action = (
        F.when(is_before_cutoff, "kept")
        .when(F.col("previous_update").isNull(), "inserted")
        .otherwise("updated")
    )
    return dataset.read(REVISED_READINGS).select(
        *READING_KEY,
        "flow_value",
        "flowstatus",
        "lastupdate",
        action.alias("action"),
        "previous_value",
    )


def gas_reference_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the operator, point and interconnection lists and return one row per record and column."""
    dataset = load_into(spark, landing_dir, target, load_network_lists)
    return read_cells(dataset, NETWORK_LISTS, "string", keep_absent=True).select(
        "request_key",
        "record_no",
        F.col("label").alias("column_name"),
        "table_name",
        F.col("value").alias("text_value"),
    )


def gas_storage_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return daily gas storage and LNG metrics per country, company and location, with the parent name."""
    return (
        load_into(spark, landing_dir, target, load_storage)
        .read(STORAGE)
        .drop("table_name", "file_path")
    )

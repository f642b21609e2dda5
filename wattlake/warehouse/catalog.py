"""Register datasets as Spark catalog namespaces so that SQL users and catalog-wide jobs can discover them."""

import json
import re
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wattlake.functions.text import sql_text, make_unique_name
from wattlake.session import run_in_parallel, create_literal_df
from wattlake.sources.landing import FORMAT_OPTIONS, SCHEMAS, Landing
from wattlake.warehouse.store import (
    LOAD_FOLDER_PREFIX,
    Dataset,
    Part,
    Table,
    list_datasets,
)
from wattlake.warehouse.wide import label_of

SYSTEM_NAMESPACES = ("default", "global_temp", "information_schema", "sys")
# Marks tables published by this library. Their table comment stores the table definition as JSON.
PUBLISHED_PROPERTY = "wattlake.published"


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog table with its dataset, table definition and SQL identifier."""

    dataset: str
    table: Table
    identifier: str
    is_published: bool


def _sql_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "_", name.lower())


def _partition_clause(dataset: Dataset, table: Table, part: Part) -> str:
    partition_spec = (
        f"load_id = {sql_text(part.write.removeprefix(LOAD_FOLDER_PREFIX))}"
    )
    if table.time:
        partition_spec += f", period_start = {sql_text(part.period)}"
    return f"PARTITION ({partition_spec}) LOCATION {sql_text(f'{dataset.path}/{part.folder}')}"


class Catalog:
    """A view of the Spark catalog with one namespace per dataset, named ``prefix`` plus the dataset name.

    The metastore may be shared with other teams, so ``only`` can restrict the view to specific datasets.
    """

    def __init__(
        self, spark: SparkSession, prefix: str = "", only: Iterable[str] | None = None
    ):
        self.spark = spark
        self.prefix = _sql_name(prefix)
        self.only = None if only is None else set(map(_sql_name, only))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Catalog":
        """Create an empty catalog with a unique prefix for scratch datasets."""
        return cls(spark, f"scratch_{uuid.uuid4().hex[:12]}_")

    @classmethod
    def of_store(
        cls,
        spark: SparkSession,
        store: str,
        prefix: str = "",
        wanted: Collection[str] = (),
    ) -> "Catalog":
        """Publish the latest version of each dataset under a store directory and return the catalog.

        If ``wanted`` matches any dataset names, only those datasets are included.
        """
        datasets = list_datasets(spark, store)
        names = [name for name in datasets if name in wanted] or list(datasets)
        catalog = cls(spark, prefix, only=names)
        run_in_parallel(
            spark, lambda name: catalog.publish(name, datasets[name]), names
        )
        return catalog

    def publish(self, name: str, dataset: Dataset) -> None:
        """Register a dataset version as external tables in the namespace for ``name``, unless already published.

        Time-partitioned tables have a ``period_start`` column that SQL filters can use for partition pruning.
        """
        namespace = self._namespace(name, dataset.path)
        version_comment = f"{dataset.path}, version {dataset.version}"
        if self.spark.catalog.getDatabase(namespace).description == version_comment:
            return
        members: dict[str, tuple[Table, str]] = {}
        for table in dataset.tables.values():
            for member in dataset.members(table):
                members[make_unique_name(_sql_name(member), members)] = table, member
        targets = {
            f"{namespace}.`{sql_name}`": member for sql_name, member in members.items()
        }
        self._withdraw(name, targets)
        for identifier, (table, member) in targets.items():
            self._publish_member(identifier, dataset, table, member)
        self.spark.sql(
            f"COMMENT ON NAMESPACE {namespace} IS {sql_text(version_comment)}"
        )

    def attach(
        self, name: str, dataset_path: str, table: Table, landing: Landing
    ) -> None:
        """Register a landing table in place as an external table of the dataset at ``dataset_path``."""
        location = landing.location(table.name)
        file_format = location.rpartition(".")[2]
        options = FORMAT_OPTIONS[file_format] | {"path": location}
        options_sql = ", ".join(
            f"{option} {sql_text(str(value))}" for option, value in options.items()
        )
        identifier = f"{self._namespace(name, dataset_path)}.`{table.name}`"
        self._create(
            identifier,
            table,
            StructType.fromDDL(SCHEMAS[table.name]),
            f"{file_format} OPTIONS ({options_sql})",
        )

    def datasets(self) -> list[str]:
        """List dataset names, excluding system namespaces."""
        namespaces = [
            row[0]
            for row in self.spark.sql(
                f"SHOW NAMESPACES LIKE '{self.prefix}*'"
            ).collect()
        ]
        dataset_names = {
            name.removeprefix(self.prefix)
            for name in namespaces
            if name not in SYSTEM_NAMESPACES
        }
        return sorted(dataset_names if self.only is None else dataset_names & self.only)

    def tables(self, *datasets: str) -> list[CatalogEntry]:
        """List the tables in the given datasets, or in all datasets if none are given."""
        return [
            self._entry(dataset, f"`{namespace}`.`{name}`")
            for dataset in datasets or self.datasets()
            for namespace, name, is_temporary in self.spark.sql(
                f"SHOW TABLES IN {self._quoted(dataset)}"
            ).collect()
            if not is_temporary
        ]

    def read(
        self, entry: CatalogEntry, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read a table, apply the optional ``partition_filter`` and drop the partition columns."""
        df = self.spark.table(entry.identifier)
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            "load_id", "period_start"
        )

    def size_bytes(self, entry: CatalogEntry) -> int:
        """Return the size of a table's data files. This also refreshes the statistics used by Spark's planner."""
        self.spark.sql(f"ANALYZE TABLE {entry.identifier} COMPUTE STATISTICS NOSCAN")
        return int(self._describe(entry.identifier)["statistics"]["size_in_bytes"])

    def columns(self) -> DataFrame:
        """Return one row per column of every table. ``label`` is the original name of a source-derived column."""
        rows = [
            (
                entry.dataset,
                entry.table.name,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get("comment"),
            )
            for entry in self.tables()
            for field in self.read(entry).schema
        ]
        schema = "schema_name string, table_name string, column_name string, data_type string, label string"
        return create_literal_df(self.spark, rows, schema)

    def _quoted(self, dataset: str) -> str:
        return f"`{self.prefix}{_sql_name(dataset)}`"

    def _namespace(self, name: str, dataset_path: str) -> str:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._quoted(name)} LOCATION {sql_text(f'{dataset_path}/_catalog')}"
        )
        return self._quoted(name)

    def _withdraw(self, name: str, target_identifiers: Collection[str]) -> None:
        """Drop previously published tables. They are external, so their data files are preserved."""
        entries = self.tables(name)
        if conflicts := [
            entry.identifier
            for entry in entries
            if entry.identifier in target_identifiers and not entry.is_published
        ]:
            raise ValueError(
                f"{conflicts[0]} exists and was not published by this library."
            )
        for entry in entries:
            if entry.is_published:
                self.spark.sql(f"DROP TABLE {entry.identifier}")

    def _publish_member(
        self, identifier: str, dataset: Dataset, table: Table, member: str
    ) -> None:
        member_table = replace(
            table,
            name=member,
            routed=False,
            key=tuple(key for key in table.key if key != "table_name"),
        )
        partition_ddl = (
            "load_id string, period_start date" if table.time else "load_id string"
        )
        storage_clause = f"parquet PARTITIONED BY ({partition_ddl}) LOCATION {sql_text(f'{dataset.path}/_catalog')}"
        self._create(
            identifier, member_table, dataset.read(table, member).schema, storage_clause
        )
        if partition_clauses := [
            _partition_clause(dataset, table, part)
            for part in dataset.parts(table)
            if part.member == member
        ]:
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD {' '.join(partition_clauses)}"
            )

    def _create(
        self, identifier: str, table: Table, schema: StructType, storage_clause: str
    ) -> None:
        columns = StructType(
            [
                StructField(
                    column.name,
                    column.dataType,
                    metadata={"comment": label} if label else None,
                )
                for column, label in zip(schema, map(label_of, schema))
            ]
        )
        self.spark.sql(
            f"CREATE TABLE {identifier} ({columns.toDDL()}) USING {storage_clause} "
            f"COMMENT {sql_text(json.dumps(asdict(table)))} TBLPROPERTIES ('{PUBLISHED_PROPERTY}' = 'true')"
        )

    def _describe(self, identifier: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").collect()[
                0
            ][0]
        )

    def _entry(self, dataset: str, identifier: str) -> CatalogEntry:
        metadata = self._describe(identifier)
        is_published = metadata[
            "type"
        ] == "EXTERNAL" and PUBLISHED_PROPERTY in metadata.get("table_properties", {})
        table = (
            Table.from_json(json.loads(metadata["comment"]))
            if is_published
            else Table(metadata["table_name"])
        )
        return CatalogEntry(dataset, table, identifier, is_published)

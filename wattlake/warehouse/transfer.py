"""Export data to CSV and copy entire datasets between stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wattlake.functions.text import quoted, replace_all
from wattlake.operators.profiles import column_profile
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import DOWNLOADS
from wattlake.session import run_in_parallel, new_scratch_path
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog, CatalogEntry
from wattlake.warehouse.store import (
    ROWS_PER_FILE,
    Dataset,
    Table,
    Transaction,
    repartition_for_write,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}
# These characters are percent-encoded in transfer files, so every record fits on one line
# and no string value can collide with the null marker.
ESCAPE_MAP = {
    "%": "%25",
    "\n": "%0A",
    "\r": "%0D",
    "\x00": "%00",
    "\N{BYTE ORDER MARK}": "%EF%BB%BF",
}
UNESCAPE_MAP = {code: character for character, code in reversed(ESCAPE_MAP.items())}
NULL_MARKER = "%N"
# As text, time series take over 20x their stored size. Gzip is not splittable, so keep each file small.
TRANSFER_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
NESTED_TYPES = (ArrayType, MapType, StructType)


def _to_csv_cell(field: StructField) -> Column:
    """Serialize a column for CSV: binary as hex, nested values as JSON and timestamps at full precision."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, BinaryType):
        value = F.hex(value)
    elif isinstance(field.dataType, NESTED_TYPES):
        value = F.to_json(value, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    elif isinstance(field.dataType, TimestampNTZType):
        value = value.cast("string")
    return value.alias(field.name)


def export_csv(
    df: DataFrame, path: str, null_marker: str = "", **options: str | int
) -> None:
    """Write CSV files with headers to a new folder. Reading them in filename order preserves the row order."""
    writer = df.select(*map(_to_csv_cell, df.schema)).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**options).csv(
        path, nullValue=null_marker, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    )


def import_csv(
    spark: SparkSession, path: str, schema: StructType, null_marker: str = ""
) -> DataFrame:
    """Read CSV files written by :func:`export_csv`."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(path, nullValue=null_marker)
    )


def _encode_column(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType, *NESTED_TYPES)):
        return replace_all(_to_csv_cell(field), ESCAPE_MAP).alias(field.name)
    return F.col(quoted(field.name))


def _decoded(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (StringType, *NESTED_TYPES)):
        value = F.when(value.contains("%"), replace_all(value, UNESCAPE_MAP)).otherwise(
            value
        )
    if isinstance(field.dataType, NESTED_TYPES):
        value = F.from_json(value, field.dataType)
    elif isinstance(field.dataType, BinaryType):
        value = F.unhex(value)
    label = field.metadata.get("comment")
    return value.alias(field.name, metadata={"label": label} if label else {})


def round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to compressed CSV files at ``path`` and read it back losslessly."""
    encoded_df = df.select(*map(_encode_column, df.schema))
    export_csv(encoded_df, path, NULL_MARKER, **TRANSFER_OPTIONS)
    return import_csv(df.sparkSession, path, encoded_df.schema, NULL_MARKER).select(
        *map(_decoded, df.schema)
    )


def copy_dataset(
    source: Catalog, name: str, target: Catalog, target_path: str
) -> Dataset:
    """Copy every table of a dataset to ``target_path`` and publish it in the target catalog.

    Time-partitioned tables are transferred as gzipped CSV, which other databases can also load, and
    keep their partition column. The copy is committed atomically.
    """
    spark = source.spark

    def transfer_table(entry: CatalogEntry) -> DataFrame:
        df = source.read(entry)
        if entry.table == DOWNLOADS:
            # Version numbering restarts in the copy.
            df = df.withColumn("version", F.lit(0))
        if not entry.table.time:
            return df
        scalar_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, NESTED_TYPES)
        ]
        return repartition_for_write(
            entry.table,
            round_trip_csv(df, new_scratch_path(spark, "transfer")),
            scalar_cols,
            like=df,
        )

    entries = source.tables(name)
    with Transaction(Dataset.open(spark, target_path)) as transaction:
        for entry, df in zip(entries, run_in_parallel(spark, transfer_table, entries)):
            transaction.replace(entry.table, df)
    target.publish(name, transaction.result)
    return transaction.result


def copy_and_profile_dataset(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Copy a dataset of three landed tables, and profile each column of the copy for comparison."""
    landing = Landing(spark, landing_dir)
    source = Catalog.scratch(spark)
    target = Catalog.scratch(spark)
    source_path = new_scratch_path(spark, "dataset")
    for table in (
        Table("gas_flows", "periodfrom"),
        Table("meter_readings", "read_at"),
        Table("registry_updates"),
    ):
        source.attach("landed", source_path, table, landing)
    copy_dataset(source, "landed", target, new_scratch_path(spark, "dataset"))
    return union_with_schema_merge(
        column_profile(target.read(entry)).select(
            F.lit(entry.table.name).alias("table_name"), "*"
        )
        for entry in target.tables()
    )

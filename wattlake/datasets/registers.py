"""Public registers: power generating units and charging devices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import german_number, small_whole_number, whole_number
from wattlake.functions.text import empty_as_null
from wattlake.functions.times import (
    TIME_PATTERN,
    ISO_DATE_PATTERN,
    day_first_date,
    iso_time,
)
from wattlake.operators.keys import first_present, find_violating_keys
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.archives import read_xml_members
from wattlake.sources.delimited import (
    Dialect,
    Field,
    cell_at,
    read_headers,
    read_records,
)
from wattlake.sources.landing import BINARY_FILES, usable
from wattlake.warehouse.store import Table
from wattlake.warehouse.wide import append_wide, read_cells

UNIT_TABLES = Table("unit_register", lookup=("record_key",), routed=True)
UNIT_KEY_PROBLEMS = Table("unit_key_problems")
CHARGERS = Table("chargers")
CHARGER_SHEETS = Table("charger_register")

# Candidate key fields for unit register records, in order of preference.
KEY_FIELDS = (
    "MastrNummer",
    "EinheitMastrNummer",
    "EegMastrNummer",
    "KwkMastrNummer",
    "NetzanschlusspunktMastrNummer",
    "Id",
    "GenMastrNummer",
    "MarktateurMastrNummer",
)
CHARGER_DIALECT = Dialect(separator=";", preamble_lines=10)
CHARGER_FIELDS = {
    "charger_id": Field(1, whole_number),
    "operator": Field(2),
    "charge_points": Field(3, small_whole_number),
    "rated_kw": Field(4, german_number),
    "commissioned_on": Field(5, day_first_date),
    "postcode": Field(6),
    "town": Field(7),
    "latitude": Field(8, german_number),
    "longitude": Field(9, german_number),
}


def field_name(name: Column) -> Column:
    """Normalize ``MaStR`` to ``Mastr`` in a field name, since the register uses both spellings."""
    return F.replace(name, F.lit("MaStR"), F.lit("Mastr"))


def extract_table_name(member: str | Column) -> Column:
    """Extract the table name from a shard's file name: ``EinheitenSolar_12.xml`` becomes ``EinheitenSolar``."""
    return F.substring_index(F.regexp_replace(member, r"\.xml\z", ""), "_", 1)


def field(name: str | Column) -> Column:
    """Return the string value of a register record's field, or null if it is empty or missing."""
    return cell_at(F.array_position("labels", name).cast("int"))


def parse_unit_records(blocks: DataFrame) -> DataFrame:
    """Return one row per register record with its table name, its shard's ``key_field``, ``labels`` and ``cells``."""
    shards = blocks.select(
        F.col("source").alias("file_path"),
        extract_table_name("member").alias("table_name"),
        first_present(KEY_FIELDS, F.transform("member_fields", field_name)).alias(
            "key_field"
        ),
        "records",
    )
    records = shards.select("file_path", "table_name", "key_field", F.inline("records"))
    return records.withColumn("labels", F.transform("labels", field_name))


def _nullify_invalid_times(records: DataFrame) -> DataFrame:
    """Set invalid values in timestamp fields to null and list the affected fields in ``invalid_times``."""

    def get_label_if_invalid(label: Column, text: Column) -> Column:
        timestamp = iso_time(text, rf"{ISO_DATE_PATTERN}(?:T{TIME_PATTERN}(?:\.\d+)?)?")
        return F.when(
            label.contains("Datum") & text.isNotNull() & timestamp.isNull(), label
        )

    def nullify_if_invalid(label: Column, text: Column) -> Column:
        return F.when(~F.array_contains("invalid_times", label), text)

    records = records.withColumn(
        "invalid_times",
        F.array_compact(F.zip_with("labels", "cells", get_label_if_invalid)),
    )
    return records.withColumn(
        "cells", F.zip_with("labels", "cells", nullify_if_invalid)
    )


def _cast_field(name: str, text: Column) -> Column:
    return text.cast("timestamp_ntz") if "Datum" in name else text


def load_units(load: Load) -> None:
    """Load new and refetched exports into one wide table per record type, and report null and duplicate keys."""
    exports = load.changed_files(
        ["unit_register"], UNIT_TABLES, log=BINARY_FILES
    ).select("source", "payload")
    blocks = load.accept_stored("unit_register", read_xml_members(exports))
    records = parse_unit_records(blocks).withColumn(
        "record_key", field(F.col("key_field"))
    )
    append_wide(load, UNIT_TABLES, _nullify_invalid_times(records), convert=_cast_field)
    staged = load.staged()
    key = ("table_name", "record_key")
    if UNIT_KEY_PROBLEMS not in staged or staged.parts(
        UNIT_TABLES
    ) != load.stored.parts(UNIT_TABLES):
        violations = find_violating_keys(staged.read(UNIT_TABLES).select(*key), key)
        load.replace(UNIT_KEY_PROBLEMS, violations.select(*key, "n_rows"))


def chargers(files: DataFrame) -> DataFrame:
    """Parse registers of public charging devices into typed records."""
    records = read_records(files, CHARGER_DIALECT, CHARGER_FIELDS)
    return records.select(F.col("source").alias("file_path"), *CHARGER_FIELDS)


@load_once(CHARGERS)
def load_chargers(load: Load) -> None:
    """Overwrite the typed table of public charging devices."""
    load.replace(
        CHARGERS,
        chargers(
            load.usable(
                "charger_register", load.landing.latin1_texts("charger_register")
            )
        ),
    )


@load_once(CHARGER_SHEETS)
def load_charger_sheets(load: Load) -> None:
    """Overwrite the raw charger register table, keeping the original headers and string values."""
    files = usable(load.landing.latin1_texts("charger_register"))
    rows = read_records(files, CHARGER_DIALECT).select(
        "source", "header", F.transform("cells", empty_as_null)
    )
    headers = read_headers(files, CHARGER_DIALECT).withColumnRenamed("header", "labels")
    load.clear(CHARGER_SHEETS)
    append_wide(
        load, CHARGER_SHEETS, rows.toDF("file_path", "labels", "cells"), headers
    )


def unit_register_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the unit register and return each populated field with its record key and string or timestamp value."""
    cells = read_cells(
        load_into(spark, landing_dir, target, load_units), UNIT_TABLES, "string"
    )
    is_timestamp = F.col("label").contains("Datum")
    return cells.filter(
        "value is not null or array_contains(invalid_times, label)"
    ).select(
        "file_path",
        "table_name",
        "key_field",
        "record_key",
        F.col("label").alias("field"),
        F.when(~is_timestamp, F.col("value")).alias("text_value"),
        F.when(is_timestamp, F.col("value").cast("timestamp_ntz")).alias("time_value"),
    )


def charger_register_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return public charging devices with typed counts, power ratings, dates and coordinates."""
    return load_into(spark, landing_dir, target, load_chargers).read(CHARGERS)

"""National energy statistics: hourly heat demand profiles and yearly sector balances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number
from wattlake.functions.text import empty_as_null
from wattlake.functions.times import TIME_PATTERN, ISO_DATE_PATTERN
from wattlake.functions.units import MINUTES_PER_HOUR
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.delimited import (
    CSV,
    Field,
    cell_at,
    headers_after,
    melt_cells,
    read_headers,
    read_records,
)
from wattlake.warehouse.store import Table
from wattlake.warehouse.wide import (
    append_wide,
    read_cells,
    disambiguate_duplicate_labels,
)

HEAT_PROFILES = Table("heat_profiles", time="utc_time", grain="year")
SECTOR_BALANCES = Table("sector_balances", lookup=("zone", "year"), routed=True)

TIMESTAMP_PATTERN = rf"^({ISO_DATE_PATTERN}T{TIME_PATTERN})(?:Z|([+-])(\d\d):?(\d\d))\z"
SHEET_PATH_PATTERN = r"(?:^|/)[^_/]*_([^/]*)_([^_/]*)/([^/]*)\.csv\z"
SECTION, ZONE, SHEET = 1, 2, 3
SHEETS_WITHOUT_DATA = ("index", "cover", "RES_hh_eff")
SECTIONS_WITH_TWO_LABELS = ("EnergyBalance", "EmissionBalance")


def _parse_local_time(stamp: Column) -> Column:
    return F.regexp_extract(stamp, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def _parse_offset_minutes(stamp: Column) -> Column:
    sign, hours, minutes = (
        F.regexp_extract(stamp, TIMESTAMP_PATTERN, group) for group in (2, 3, 4)
    )
    return F.when(sign == "-", -1).otherwise(1) * (
        hours.try_cast("int") * MINUTES_PER_HOUR + minutes.try_cast("int")
    )


@load_once(HEAT_PROFILES)
def load_heat_profiles(load: Load) -> None:
    """Overwrite the hourly heat demand and heat pump efficiency table, with one column per country and variable."""
    time_fields = {
        "utc_time": Field("utc_timestamp", _parse_local_time),
        "local_time": Field("cet_cest_timestamp", _parse_local_time),
        "offset_minutes": Field("cet_cest_timestamp", _parse_offset_minutes),
    }
    hourly_df = read_records(
        load.texts("heat_profile"),
        CSV,
        time_fields,
        labels=disambiguate_duplicate_labels(headers_after(2)),
    )
    values = F.transform("cells", number).alias("cells")
    load.clear(HEAT_PROFILES)
    append_wide(
        load,
        HEAT_PROFILES,
        hourly_df.select(
            F.col("source").alias("file_path"), *time_fields, "labels", values
        ),
    )


def _extract_sheet_path_part(group: int) -> Column:
    return F.regexp_extract("source", SHEET_PATH_PATTERN, group)


def _year_headers() -> Column:
    return F.transform("header", lambda name: F.when(name.rlike(r"^\d{4}\z"), name))


def transpose_sheets(sheets_df: DataFrame) -> DataFrame:
    """Transpose to one row per sheet and year, dropping years with no numeric values.

    If a label is duplicated, the value from its first line is used.
    """
    has_two_labels = _extract_sheet_path_part(SECTION).isin(*SECTIONS_WITH_TWO_LABELS)
    records_df = read_records(
        sheets_df, labels=_year_headers(), two_labels=has_two_labels
    )
    item_label = F.btrim(
        F.concat_ws("_", cell_at(1), F.when(F.col("two_labels"), cell_at(2))),
        F.lit("_"),
    )
    melted_df = melt_cells(
        records_df.withColumn("item", empty_as_null(item_label)), number
    )
    deduplicated_df = melted_df.groupBy(
        "source", F.col("label").cast("int").alias("year"), "item"
    ).agg(
        F.min_by("value", "line_no").alias("value"), F.count("value").alias("n_numbers")
    )
    # The collected list is bounded: each sheet and year has at most one value per target column.
    yearly_df = deduplicated_df.groupBy("source", "year").agg(
        F.collect_list(F.struct("item", "value")).alias("figures"),
        F.sum("n_numbers").alias("n_numbers"),
    )
    return yearly_df.filter("n_numbers > 0").selectExpr(
        "source", "year", "figures.item as labels", "figures.value as cells"
    )


@load_once(SECTOR_BALANCES)
def load_sector_balances(load: Load) -> None:
    """Overwrite one table per section and sheet, with a row per year and zone and a column per label."""
    sheets_df = load.texts("sector_balance").filter(
        ~_extract_sheet_path_part(SHEET).isin(*SHEETS_WITHOUT_DATA)
    )
    missing_years_df = read_headers(sheets_df).filter(
        F.array_max(_year_headers()).isNull()
    )
    load.report("sector_balance", missing_years_df, "sheet without years")
    balances_df = transpose_sheets(sheets_df).select(
        F.col("source").alias("file_path"),
        "year",
        F.lower(
            F.concat_ws(
                "_", _extract_sheet_path_part(SECTION), _extract_sheet_path_part(SHEET)
            )
        ).alias("table_name"),
        _extract_sheet_path_part(ZONE).alias("zone"),
        "labels",
        "cells",
    )
    load.clear(SECTOR_BALANCES)
    append_wide(load, SECTOR_BALANCES, balances_df)


def heat_profile_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the heat profiles and return each hourly value with its UTC and local time, country and variable."""
    cells_df = read_cells(
        load_into(spark, landing_dir, target, load_heat_profiles), HEAT_PROFILES
    )
    label_parts = F.split("label", "_", 2)
    return cells_df.select(
        "file_path",
        "utc_time",
        "local_time",
        "offset_minutes",
        F.get(label_parts, 0).alias("country"),
        F.get(label_parts, 1).alias("variable"),
        "value",
    )


def sector_balance_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the sector balances and return their values by sheet, year and label."""
    cells_df = read_cells(
        load_into(spark, landing_dir, target, load_sector_balances), SECTOR_BALANCES
    )
    return cells_df.select("file_path", "year", "label", "table_name", "zone", "value")

"""Balancing reserve tenders: demands, results and anonymous bids.

The daily sheets are in wide format, with a group of columns per area, and their schema has changed
several times. They are stored with one row per product and area, a delivery period and hourly prices.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number, whole_number
from wattlake.functions.text import empty_as_null, lookup, path_part, replace_all
from wattlake.functions.times import HOUR, iso_midnight, add_intervals
from wattlake.operators.reshape import column_groups
from wattlake.plans.loading import Load, load_into
from wattlake.session import materialize
from wattlake.sources.delimited import (
    CSV,
    Field,
    cell_at,
    header_position,
    read_headers,
    read_records,
)
from wattlake.warehouse.store import Dataset, Table
from wattlake.warehouse.wide import (
    append_filled_columns,
    append_wide,
    disambiguate_duplicate_labels,
)

DEMANDS = Table("demands", time="date_from", grain="year", routed=True)
FCR_RESULTS = Table("fcr_results", time="date_from", grain="year")
FRR_RESULTS = Table("frr_results", time="date_from", grain="year", routed=True)
BIDS = Table("bids", time="date_from", grain="year", routed=True)
SHEETS = Table("sheets", routed=True)
SHEET_COLUMNS = Table("sheet_columns")

FEEDS = ("reserve_demand", "reserve_fcr", "reserve_frr", "reserve_bid")

# The countries that take part in the tenders, and their area codes.
AREA_CODES = {
    "GERMANY": "DE",
    "NETHERLANDS": "NL",
    "BELGIUM": "BE",
    "AUSTRIA": "AT",
    "SLOVENIA": "SI",
    "CZECH_REPUBLIC": "CZ",
    "DENMARK": "DK",
    "FRANCE": "FR",
    "SWITZERLAND": "CH",
}
# Placeholders the sheets use for missing values.
NULL_MARKERS = ("-", "n.a.", "n.e.")

# Header suffix patterns for per-area columns. Older sheets price capacity per product, newer ones per hour.
CAPACITY_PRICE_PATTERN = r"CAPACITY_PRICE_\[(?:EUR/MW|\(EUR/MW\)/h)\]"
STATISTICS = ("min", "average", "marginal")
DEMAND_MEASURES = {
    "demand_mw": r"(?:_COUNTRY|_BLOCK)?_DEMAND_\[MW\]",
    "export_limit_mw": r"(?:_COUNTRY|_BLOCK)?_EXPORT_LIMIT_\[MW\]",
    "nuclear_portion_mw": r"(?:_COUNTRY|_BLOCK)?_CORE_PORTION_\[MW\]",
}
FCR_MEASURES = {
    "demand_mw": r"_DEMAND_\[MW\]",
    "settlementcapacity_price_eur_mw": r"_SETTLEMENTCAPACITY_PRICE_\[EUR/MW\]",
    "deficit_surplus_mw": r"_(?:DEFICIT\(-\)_SURPLUS|IMPORT\(-\)_EXPORT)\(\+\)_\[MW\]",
}
FRR_MEASURES = {
    **{
        f"{name}_capacity_price_eur_mwh": f"_{name.upper()}_{CAPACITY_PRICE_PATTERN}"
        for name in STATISTICS
    },
    "import_export_mw": r"_IMPORT\(-\)_EXPORT\(\+\)_\[MW\]",
    "sum_of_offered_capacity_mw": r"_SUM_OF_OFFERED_CAPACITY_\[MW\]",
    **{
        f"{name}_energy_price_eur_mwh": rf"_{name.upper()}_ENERGY_PRICE_\[EUR/MWh\]"
        for name in STATISTICS
    },
}

LINE_FIELDS = {
    "product": Field(("PRODUCT", "PRODUCTNAME")),
    "first_day": Field(("DELIVERY_DATE", "DATE_FROM"), iso_midnight),
    "last_day": Field("DATE_TO", iso_midnight),
}
BID_FIELDS = {
    "country": Field("COUNTRY"),
    "price_per_product": Field("CAPACITY_PRICE_[EUR/MW]", number),
    "price_per_hour": Field("CAPACITY_PRICE_[(EUR/MW)/h]", number),
    "energy_price_eur_mwh": Field("ENERGY_PRICE_[EUR/MWh]", number),
    "offered_capacity_mw": Field("OFFERED_CAPACITY_[MW]", number),
    "allocated_capacity_mw": Field("ALLOCATED_CAPACITY_[MW]", number),
}
CAPACITY_PRODUCT_PATTERN = r"^[A-Za-z]+_(\d\d)_(\d\d)\z"
LINE_COLUMNS = ("file_path", "table_name", "date_from", "date_to", "product")


def area_code(area: Column) -> Column:
    """Map a country name to its area code. Existing codes and unmapped names such as TOTAL are left unchanged."""
    return F.coalesce(lookup(area, AREA_CODES), area)


def parse_tender_sheets(
    sheets: DataFrame, fields: Mapping[str, Field], **per_sheet: Column
) -> DataFrame:
    """Parse tender sheets into records with a product, its duration in ``hours`` and its delivery period.

    A capacity product name such as ``NEG_04_08`` encodes its start and end hour; records with a
    malformed one are marked ``rejected``. Energy products only have a delivery date.
    """
    is_energy = header_position("DELIVERY_DATE").isNotNull()
    records = read_records(
        sheets,
        CSV,
        fields,
        table_name=path_part("source", 1),
        is_energy=is_energy,
        **per_sheet,
    )
    start, end = (
        whole_number(F.regexp_extract("product", CAPACITY_PRODUCT_PATTERN, group))
        for group in (1, 2)
    )
    records = records.withColumns({"first_hour": start, "last_hour": end})
    hours = F.col("last_hour") - F.col("first_hour")
    is_capacity = ~F.col("is_energy")
    return records.withColumns(
        {
            "file_path": F.col("source"),
            "hours": F.when(is_capacity & (hours > 0), hours),
            "date_from": add_intervals(
                F.col("first_day"),
                F.when(is_capacity, F.col("first_hour")).otherwise(0),
                HOUR,
            ),
            "date_to": F.when(
                is_capacity, add_intervals(F.col("last_day"), "last_hour", HOUR)
            ),
            "rejected": F.when(
                is_capacity & (F.coalesce(hours, F.lit(0)) <= 0), "malformed product"
            ),
        }
    )


def _unpivot_by_area(
    load: Load, feed: str, table: Table, measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot new and corrected sheets to one row per record and area, dropping rows whose measures are all null."""
    records = parse_tender_sheets(
        load.changed_files([feed], table).select("source", "payload"),
        LINE_FIELDS,
        groups=column_groups(F.col("header"), "area", measures),
        priced_per_product=F.transform(
            "header", lambda name: name.endswith("_CAPACITY_PRICE_[EUR/MW]")
        ),
    )

    def parse_measure(position: Column) -> Column:
        hours = F.when(
            F.get("priced_per_product", position - 1), F.col("hours")
        ).otherwise(1)
        return number(cell_at(position)) / hours

    def build_area_struct(group: Column) -> Column:
        return F.struct(
            area_code(group["area"]).alias("area"),
            *(parse_measure(group[name]).alias(name) for name in measures),
        )

    areas = F.transform("groups", build_area_struct).alias("areas")
    valid = load.accept(
        feed, records.select("source", "line_no", "rejected", *LINE_COLUMNS, areas)
    )
    return valid.select(*LINE_COLUMNS, F.inline("areas")).dropna(
        how="all", subset=list(measures)
    )


def load_demands(load: Load) -> None:
    """Append the tendered demand per product and area from new and corrected sheets."""
    load.append(
        DEMANDS, _unpivot_by_area(load, "reserve_demand", DEMANDS, DEMAND_MEASURES)
    )


def load_fcr_results(load: Load) -> None:
    """Append primary reserve (FCR) results, supporting both the old and the new sheet schema."""
    load.append(
        FCR_RESULTS,
        _unpivot_by_area(load, "reserve_fcr", FCR_RESULTS, FCR_MEASURES).drop(
            "table_name"
        ),
    )


def load_frr_results(load: Load) -> None:
    """Append restoration reserve (FRR) results, with capacity prices normalized to hourly rates."""
    load.append(
        FRR_RESULTS, _unpivot_by_area(load, "reserve_frr", FRR_RESULTS, FRR_MEASURES)
    )


def parse_bid_sheets(sheets: DataFrame) -> DataFrame:
    """Parse bid sheets into records with a delivery period, area code and prices. Capacity prices are per hour."""
    return parse_tender_sheets(sheets, LINE_FIELDS | BID_FIELDS).select(
        "source",
        "line_no",
        "rejected",
        *LINE_COLUMNS,
        F.when(
            ~F.col("country").isin(*NULL_MARKERS), area_code(F.upper("country"))
        ).alias("area"),
        F.coalesce(F.col("price_per_product") / F.col("hours"), "price_per_hour").alias(
            "capacity_price_eur_mwh"
        ),
        "energy_price_eur_mwh",
        "offered_capacity_mw",
        "allocated_capacity_mw",
    )


def load_bids(load: Load) -> None:
    """Append anonymous bids. Each table omits the price columns that are always null in its sheets."""
    bids = parse_bid_sheets(
        load.changed_files(["reserve_bid"], BIDS).select("source", "payload")
    )
    append_filled_columns(
        load, BIDS, load.accept("reserve_bid", bids).drop("source", "line_no")
    )


def column_name(header: Column) -> Column:
    """A sheet's header as a column name: ``TOTAL_DEMAND_[MW]`` becomes ``total_demand_mw``."""
    name = replace_all(
        F.lower(header),
        {"(eur/mw)/h": "eur_mwh", "productname": "product", "/": "_", " ": "_"},
    )
    return F.translate(name, "[]()-+", "")


def load_sheets(load: Load) -> None:
    """Append new sheets from all four feeds in raw form. Each table's schema is the union of its sheets' columns."""
    sheets = load.changed_files(FEEDS, SHEET_COLUMNS, SHEETS, cached=True).select(
        "source", "payload"
    )
    names = F.transform("header", column_name)
    lineage = (
        F.col("source").alias("file_path"),
        path_part("source", 1).alias("table_name"),
    )
    load.append(
        SHEET_COLUMNS,
        read_headers(sheets).select(
            *lineage, F.array_compact(names).alias("column_names")
        ),
    )
    records = read_records(sheets, labels=disambiguate_duplicate_labels(names))
    cells = F.transform("cells", empty_as_null).alias("cells")
    append_wide(load, SHEETS, records.select(*lineage, "line_no", "labels", cells))


def detect_schema_drift(dataset: Dataset) -> DataFrame:
    """Return the added and missing columns of each stored sheet, relative to earlier sheets of the same table."""
    sheets = dataset.read(SHEET_COLUMNS)
    columns = sheets.select(
        "table_name", "file_path", F.explode("column_names").alias("column_name")
    )
    first_seen = columns.groupBy("table_name", "column_name").agg(
        F.min("file_path").alias("debut")
    )
    # Collect each table's columns into one array so the join does not fan out to a row per sheet and column.
    table_columns = first_seen.groupBy("table_name").agg(
        F.collect_list(F.struct("column_name", "debut")).alias("all")
    )

    def classify_change(column: Column) -> Column:
        is_missing = (column["debut"] < F.col("file_path")) & ~F.array_contains(
            "column_names", column["column_name"]
        )
        change = F.when(column["debut"] == F.col("file_path"), "added").when(
            is_missing, "missing"
        )
        return F.struct(
            column["column_name"].alias("column_name"),
            "table_name",
            change.alias("change"),
        )

    changes = F.filter(
        F.transform("all", classify_change), lambda column: column["change"].isNotNull()
    )
    return sheets.join(materialize(table_columns), "table_name").select(
        "file_path", F.inline(changes)
    )


def reserve_demand_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return tendered demand, export limit and core portion per product and area."""
    return load_into(spark, landing_dir, target, load_demands).read(DEMANDS)


def reserve_fcr_result_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return primary reserve demand, settlement price and deficit or surplus per product and area."""
    return load_into(spark, landing_dir, target, load_fcr_results).read(FCR_RESULTS)


def reserve_frr_result_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return the eight restoration reserve result measures per product and area."""
    return load_into(spark, landing_dir, target, load_frr_results).read(FRR_RESULTS)


def reserve_bid_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return anonymous bids with their delivery period, hourly price and area code."""
    return load_into(spark, landing_dir, target, load_bids).read(BIDS)


def schema_drift_report(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load all tender sheets and report schema drift between them."""
    return detect_schema_drift(load_into(spark, landing_dir, target, load_sheets))

"""Daily market reports and intraday trades, ingested from an energy exchange's directory tree."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import (
    german_number,
    number,
    small_whole_number,
    whole_number,
)
from wattlake.functions.text import empty_as_null, path_part
from wattlake.functions.times import iso_date, iso_time
from wattlake.plans.loading import Load, load_into
from wattlake.sources.delimited import Dialect, Field, cell_at, read_records
from wattlake.warehouse.store import Table
from wattlake.warehouse.wide import append_wide, read_cells

REPORTS = Table("reports", routed=True)
TRADES = Table("trades", time="delivery_date", grain="month", routed=True)

REPORT_DIALECT = Dialect(separator=";", quote=None, header=False)
TRADE_DIALECT = Dialect(preamble_lines=1)
TRADE_FIELDS = {
    "trade_id": Field("Trade ID", whole_number),
    "delivery_date": Field("Date", iso_date),
    "delivery_hour": Field("Hour from", small_whole_number),
    "traded_at": Field("Time Stamp", iso_time),
    "area_buy": Field("Market Area Buy"),
    "area_sell": Field("Market Area Sell"),
    "volume_mw": Field(("Quantity (MW)", "Volume (MW)"), number),
    "price_eur": Field("Price (EUR)", number),
}

# Tags of the data record types. AL records are excluded because they only hold a line count.
RECORD_TAGS = ("ST", "PR", "OT", "SP", "IL")
# Futures and options share the tables for these tags, but futures lack the option columns.
OPTION_TAGS = ("PR", "OT")
OPTION_COLUMNS = ["Strike", "Underlying", "Type"]


def is_archived() -> Column:
    """Check whether a file is in one of the exchange's archive directories, which are not loaded."""
    return F.col("source").rlike("(?i)archive")


def is_intraday_trades() -> Column:
    """Check whether a file contains intraday trades and is not archived."""
    return F.col("source").contains("intraday_transactions") & ~is_archived()


def _record_layout(comment: Column) -> Column:
    """Parse a data type comment into its record ``tag``, column ``names`` and missing option columns."""
    tag = F.regexp_extract(comment[0], r"^\((.*)\)\z", 1)
    names = F.slice(comment, 2, F.size(comment))
    missing_columns = F.when(
        tag.isin(*OPTION_TAGS), F.array_except(F.lit(OPTION_COLUMNS), names)
    ).otherwise(F.array())
    return F.struct(
        tag.alias("tag"), names.alias("names"), missing_columns.alias("lacking")
    )


def parse_report_lines(files: DataFrame) -> DataFrame:
    """Parse tagged market report lines into ``table_name``, ``labels`` and ``cells``.

    A comment such as ``# Data type(PR);Product;Maturity`` defines the header for the file's PR lines.
    Lines whose tag has no such comment are flagged as ``rejected``.
    """
    comments = F.array_distinct(
        F.regexp_extract_all("payload", F.lit(r"(?md)^\uFEFF?#\s*Data type(\(.*)$"), 1)
    )
    files = files.withColumns(
        {
            "layouts": F.transform(
                F.transform(comments, lambda text: REPORT_DIALECT.names(text)),
                _record_layout,
            ),
            "market": F.translate(
                F.regexp_extract("source", r"market_data/(.*?)/csv/", 1), "/", "_"
            ),
        }
    )
    lines = (
        read_records(files, REPORT_DIALECT)
        .withColumn("tag", cell_at(1))
        .filter(F.col("tag").isin(*RECORD_TAGS))
    )
    lines = lines.withColumn(
        "layout",
        F.get(F.filter("layouts", lambda layout: layout["tag"] == F.col("tag")), 0),
    )
    return lines.select(
        "source",
        "line_no",
        F.concat_ws("_", "market", "tag").alias("table_name"),
        F.concat("layout.names", "layout.lacking").alias("labels"),
        F.transform(
            F.slice("cells", 2, F.array_size("layout.names")), empty_as_null
        ).alias("cells"),
        F.when(F.col("layout").isNull(), "tag without a data type comment").alias(
            "rejected"
        ),
    )


def load_reports(load: Load) -> None:
    """Route the lines of new and refetched reports to one wide table per market and record tag."""
    files = (
        load.changed_files(["exchange_report"], REPORTS)
        .filter(~is_archived())
        .select("source", "payload")
    )
    lines = load.accept("exchange_report", parse_report_lines(files))
    append_wide(load, REPORTS, lines.withColumnRenamed("source", "file_path"))


def trades(files: DataFrame) -> DataFrame:
    """Parse intraday trade files into typed records with their ``country`` and raw ``cells``."""
    records = read_records(
        files.filter(is_intraday_trades()),
        TRADE_DIALECT,
        TRADE_FIELDS,
        country=path_part("source", 3),
    )
    table_name = F.concat(F.lit("power_"), "country", F.lit("_spot")).alias(
        "table_name"
    )
    return records.select(
        F.col("source").alias("file_path"),
        table_name,
        *TRADE_FIELDS,
        "country",
        "cells"
    )


def load_trades(load: Load) -> None:
    """Load new and refetched intraday trade files into one table per country, and report other files as rejected."""
    files = load.changed_files(["exchange_trade"], TRADES).select("source", "payload")
    load.report(
        "exchange_trade",
        files.filter(~is_archived() & ~is_intraday_trades()),
        "not intraday trades",
    )
    load.append(TRADES, trades(files).drop("country", "cells"))


def exchange_report_routing(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the routed report tables and return each cell as text and, if parseable, as a number."""
    cells = read_cells(
        load_into(spark, landing_dir, target, load_reports), REPORTS, "string"
    )
    return cells.select(
        "file_path",
        "line_no",
        F.col("label").alias("column_name"),
        "table_name",
        F.col("value").alias("text_value"),
        german_number("value").alias("number_value"),
    )


def exchange_trade_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return all intraday power trades, mapping the volume header variants to a single column."""
    return load_into(spark, landing_dir, target, load_trades).read(TRADES)

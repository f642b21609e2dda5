"""Consumer tariffs: grid fees, charging station prices and district heating prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.regions import parse_postcode_mappings
from wattlake.functions.html import (
    extract_first_table,
    row_cells,
    extract_table_rows,
    extract_text_lines,
)
from wattlake.functions.numbers import german_number, german_range
from wattlake.functions.text import empty_as_null, trimmed
from wattlake.functions.times import day_first_date
from wattlake.functions.units import MINUTES_PER_HOUR
from wattlake.operators.keys import latest
from wattlake.operators.reshape import explode_distributed
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.session import spread
from wattlake.sources.documents import json_member, read_documents
from wattlake.warehouse.store import Table

GRID_FEES = Table("grid_fees")
STATIONS = Table("charging_stations")
HEAT_PRICES = Table("heat_prices")

# Maps each target column to its source field in the tariff response.
GRID_FEE_PARTS = {
    "working_price_grid_ct_per_kwh": "working_price_grid",
    "power_price_grid_eur_per_kw": "power_price_grid",
    "fee_measurement_eur_per_year": "fee_measurement",
}
STATION_LIST_SCHEMA = (
    "struct<summaries array<struct<device_id bigint, lat double, lon double>>>"
)
OWNER_LINE_PREFIX = "Preis (Festgelegt von "
HEAT_PRICE_COLUMNS = (
    "town",
    "company",
    "house_ct_kwh",
    "block_ct_kwh",
    "industry_ct_kwh",
    "price_date",
    "size",
    "loss_mwh",
    "loss_percent",
    "renewable",
    "cogeneration_percent",
    "primary_energy_factor",
)


@load_once(GRID_FEES)
def load_grid_fees(load: Load) -> None:
    """Load each district's grid fees, including tax, as quoted for its lowest postcode."""
    postcodes_df = parse_postcode_mappings(load.texts("postcode_list")).filter(
        "nuts3 is not null"
    )
    districts_df = postcodes_df.groupBy("nuts3").agg(F.min("code").alias("zip_code"))
    fields_ddl = ", ".join(
        f"{field} struct<value_vat double>" for field in GRID_FEE_PARTS.values()
    )
    document = F.from_json("payload", f"prices struct<{fields_ddl}>")
    is_json_object = F.json_object_keys("payload").isNotNull()
    responses_df = read_documents(
        load.landing.responses("grid_fee"), F.when(is_json_object, document)
    )
    fees_df = districts_df.join(
        responses_df, F.col("zip_code") == F.col("source"), "left"
    ).select(
        "nuts3",
        "zip_code",
        *(
            F.col(f"content.prices.{field}.value_vat").alias(name)
            for name, field in GRID_FEE_PARTS.items()
        ),
        F.col("nuts3").alias("source"),
        F.when(F.col("content").isNull(), "district without a usable answer").alias(
            "rejected"
        ),
    )
    load.replace(GRID_FEES, load.accept("grid_fee", fees_df).drop("source"))


def _extract_last_amount(unit_factors: dict[str, int]) -> Column:
    """Return the last valid leading amount on lines ending in a given unit, scaled by its factor, or 0 if none."""

    def parse_amount(line: Column) -> Column:
        factor = F.coalesce(
            *(
                F.when(line.endswith(unit), factor)
                for unit, factor in unit_factors.items()
            )
        )
        return factor * german_number(F.substring_index(line, " ", 1))

    return F.coalesce(
        F.try_element_at(
            F.array_compact(F.transform("lines", parse_amount)), F.lit(-1)
        ),
        F.lit(0.0),
    )


def _extract_owner() -> Column:
    owner_line = F.try_element_at(
        F.filter("lines", lambda line: line.startswith(OWNER_LINE_PREFIX)), F.lit(-1)
    )
    owner_name = trimmed(
        F.replace(F.substr(owner_line, F.lit(len(OWNER_LINE_PREFIX) + 1)), F.lit(")"))
    )
    return F.coalesce(owner_name, F.lit("unknown customer"))


@load_once(STATIONS)
def load_stations(load: Load) -> None:
    """Overwrite the charging stations, enriched with energy price, hourly parking fee and owner from their pages."""
    responses_df = load.landing.responses("station_list", with_serial=True)
    listings_df = read_documents(
        responses_df, json_member("station_list", STATION_LIST_SCHEMA)["summaries"]
    )
    devices_df = load.accept("station_list", listings_df).select(
        "serial", F.inline("content")
    )
    stations_df = latest(
        devices_df.filter("device_id is not null"), ["device_id"], "serial"
    )

    pages_df = spread(
        load.usable("station_price", load.landing.responses("station_price")), "source"
    )
    pages_df = pages_df.select("source", extract_text_lines("payload").alias("lines"))
    station_prices_df = stations_df.join(
        pages_df, F.col("device_id").cast("string") == F.col("source"), "left"
    ).select(
        F.col("device_id").alias("cs_id"),
        "lat",
        "lon",
        _extract_last_amount({"€/kWh": 1}).alias("price_e_kwh"),
        _extract_last_amount({"€/Std.": 1, "€/Min.": MINUTES_PER_HOUR}).alias(
            "parking"
        ),
        _extract_owner().alias("kunde"),
        F.concat_ws("</br> ", "lines").alias("price_strings"),
    )
    load.replace(STATIONS, station_prices_df)


def _read_heat_price_rows(load: Load) -> DataFrame:
    """Read the rows with the expected cell count from each page's first table, as one string column per cell."""
    pages_df = load.usable("heat_price", load.landing.responses("heat_price"))
    tables_df = pages_df.select(
        "source", extract_first_table("payload").alias("markup")
    )
    tables_df = tables_df.withColumn(
        "rejected", F.when(F.col("markup").isNull(), "page without a table")
    )
    complete_rows = extract_table_rows("markup", len(HEAT_PRICE_COLUMNS)).alias("rows")
    tables_df = load.accept("heat_price", tables_df).select("source", complete_rows)
    rows_df = explode_distributed(
        tables_df, "rows", key="source", into=("row_no", "cells"), parse=row_cells
    )
    return rows_df.withColumns(
        {name: F.col("cells")[index] for index, name in enumerate(HEAT_PRICE_COLUMNS)}
    )


@load_once(HEAT_PRICES)
def load_heat_prices(load: Load) -> None:
    """Overwrite the district heating prices, parsing network size and renewable share into numeric ranges.

    Size formats are ``a - b``, ``bis b`` (up to) and ``größer a`` (above). Share formats are ``a - b``,
    ``bis b``, ``<b`` and a single number.
    """
    numeric_columns = [
        name
        for name in HEAT_PRICE_COLUMNS
        if name not in ("town", "company", "price_date")
    ]
    rows_df = _read_heat_price_rows(load).withColumns(
        {name: trimmed(F.regexp_replace(name, "%|MW", "")) for name in numeric_columns}
    )
    rows_df = rows_df.withColumns(
        {name: german_range(name) for name in ("size", "renewable")}
    )
    size, share = F.col("size"), F.col("renewable")

    def parse_numeric_columns(*names: str) -> list[Column]:
        return [german_number(name).alias(name) for name in names]

    prices_df = rows_df.select(
        F.col("source").alias("request_key"),
        "row_no",
        empty_as_null("town").alias("town"),
        empty_as_null("company").alias("company"),
        *parse_numeric_columns("house_ct_kwh", "block_ct_kwh", "industry_ct_kwh"),
        day_first_date("price_date").alias("price_date"),
        F.when(size["form"].isin("-", "größer"), size["first"])
        .when(size["form"] == "bis", 0.0)
        .alias("size_min_mw"),
        F.when(size["form"].isin("-", "bis"), size["last"]).alias("size_max_mw"),
        *parse_numeric_columns("loss_mwh", "loss_percent"),
        F.when(share["form"].isin("-", ""), share["first"]).alias("renewable_min"),
        F.when(share["form"].isin("-", "", "bis", "<"), share["last"]).alias(
            "renewable_max"
        ),
        *parse_numeric_columns("cogeneration_percent", "primary_energy_factor"),
    )
    load.replace(HEAT_PRICES, prices_df)


def grid_fee_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the grid energy charge, capacity charge and metering fee for each district."""
    return load_into(spark, landing_dir, target, load_grid_fees).read(GRID_FEES)


def charging_price_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return every listed charging station with its coordinates, prices and owner."""
    return load_into(spark, landing_dir, target, load_stations).read(STATIONS)


def heat_price_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the prices and key metrics of every district heating network."""
    return load_into(spark, landing_dir, target, load_heat_prices).read(HEAT_PRICES)

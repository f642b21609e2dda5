"""Oil, gas, coal and emission allowance prices, normalised to euro time series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number
from wattlake.functions.times import TIME_PATTERN, DAY, ISO_DATE_PATTERN
from wattlake.functions.units import (
    GJ_PER_KWH,
    KWH_PER_LITRE_OF_OIL,
    KWH_PER_MWH,
    LITRES_PER_BARREL,
)
from wattlake.operators.keys import earliest
from wattlake.operators.ordered import Series, join_as_of, fill_nulls, fill_time_gaps
from wattlake.plans.loading import Load, load_into, load_once
from wattlake.sources.documents import json_list, read_documents, xml_rows
from wattlake.warehouse.merging import replace_series
from wattlake.warehouse.store import Table

OIL = Table("oil_price", time="price_date", grain="year", lookup=("product",))
GAS = Table("gas_price", time="price_date", grain="year", lookup=("product",))
COAL = Table("coal_price", time="price_date", grain="year", lookup=("product",))
CARBON = Table("carbon_price", time="price_date", grain="year", lookup=("product",))

PRODUCT_DAYS = Series(["product"], "price_date", chunk_size=366)
CALENDAR = Series([], "price_date", chunk_size=366)


def _read_quotes(
    load: Load,
    feed: str,
    entries: Column,
    date_field: str,
    prices: Mapping[str, Column],
) -> DataFrame:
    """Read the ``prices`` columns per product and valid date, keeping the first entry for duplicate dates."""
    documents = load.accept(feed, read_documents(load.landing.responses(feed), entries))
    exploded = documents.select("source", F.posexplode("content")).select(
        "source", "pos", "col.*"
    )
    price_date = F.regexp_extract(
        date_field, rf"^({ISO_DATE_PATTERN})(?:T{TIME_PATTERN}Z)?\z", 1
    ).try_cast("date")
    quotes = exploded.select(
        F.col("source").alias("product"),
        price_date.alias("price_date"),
        *(price.alias(name) for name, price in prices.items()),
        "pos",
    )
    return load.shared(
        earliest(
            quotes.filter("price_date is not null"), ["product", "price_date"], "pos"
        ).drop("pos")
    )


def _read_closing_rates(load: Load, symbols: Mapping[str, str]) -> DataFrame:
    """Pivot closing rates to one row per trading day. ``symbols`` maps output column names to symbols."""
    symbol_column = F.col("symbol")
    rate_column = F.col("close_rate")
    rates = load.landing.table("market_rates").filter(
        symbol_column.isin(*symbols.values())
    )
    return rates.groupBy(F.col("rate_date").alias("price_date")).agg(
        *(
            F.max(F.when(symbol_column == symbol, rate_column)).alias(name)
            for name, symbol in symbols.items()
        )
    )


def _join_daily_rates(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    return quotes.join(rates, "price_date", "left").select(
        *quotes.columns, *rates.drop("price_date").columns
    )


def _with_nearest_rates(
    load: Load, quotes: DataFrame, symbols: Mapping[str, str]
) -> DataFrame:
    """Join the daily rates. Missing rates are backward-filled, then forward-filled, within each product."""
    return fill_nulls(
        _join_daily_rates(quotes, _read_closing_rates(load, symbols)),
        PRODUCT_DAYS,
        list(symbols),
        "after",
        "before",
    )


def _write_changed_prices(
    load: Load, feed: str, table: Table, prices: DataFrame
) -> None:
    """Write only the changes. Each response holds a product's full history, and a new rate can affect past dates."""
    if load.stored.parts(table):
        replace_series(
            load,
            table,
            prices,
            load.landing.responses(feed).select(F.col("source").alias("product")),
        )
    else:
        load.append(table, prices)


@load_once(OIL)
def load_oil(load: Load) -> None:
    """Overwrite the daily crude prices, converted from USD per barrel to EUR per barrel and per kWh."""
    entries = xml_rows("BasketList", "_data string, _val string")
    quotes = _read_quotes(
        load, "oil_price", entries, "_data", {"usd_per_barrel": number("_val")}
    )
    prices = _with_nearest_rates(
        load, quotes, {"usd_eur": "USDEUR", "future_usd_per_barrel": "CRUDE"}
    )
    eur_per_barrel = F.col("usd_per_barrel") * F.col("usd_eur")
    eur_per_kwh = eur_per_barrel / LITRES_PER_BARREL / KWH_PER_LITRE_OF_OIL
    load.replace(
        OIL,
        prices.withColumns(
            {"euro_per_barrel": eur_per_barrel, "euro_per_kwh": eur_per_kwh}
        ),
    )


def load_gas(load: Load) -> None:
    """Update the daily gas prices, converted from PLN per MWh to EUR per MWh and per kWh."""
    entries = json_list("date string, price double")
    quotes = _read_quotes(
        load, "gas_price", entries, "date", {"price_pln_per_mwh": F.col("price")}
    )
    eur_per_mwh = F.col("price_pln_per_mwh") * F.col("pln_eur")
    prices = _with_nearest_rates(load, quotes, {"pln_eur": "PLNEUR"})
    prices = prices.withColumns(
        {
            "price_eur_per_mwh": eur_per_mwh,
            "price_eur_per_kwh": eur_per_mwh / KWH_PER_MWH,
        }
    )
    _write_changed_prices(load, "gas_price", GAS, prices)


def load_coal(load: Load) -> None:
    """Update the coal prices, converted to EUR at the first exchange rate on or after the start of the month.

    Prices dated mid-month or after the last available rate use the rate forward-filled from the previous price.
    """
    entries = json_list(
        "date string, pscmi1_pln_per_gj double, pscmi1_pln_per_t double"
    )
    pln_prices = {
        "pln_per_gj": F.col("pscmi1_pln_per_gj"),
        "pln_per_t": F.col("pscmi1_pln_per_t"),
    }
    quotes = _read_quotes(load, "coal_price", entries, "date", pln_prices)
    month_starts = quotes.filter(F.dayofmonth("price_date") == 1)
    monthly_rates = join_as_of(
        month_starts,
        _read_closing_rates(load, {"pln_eur": "PLNEUR"}),
        CALENDAR,
        "pln_eur",
        "after",
    )
    eur_per_gj = F.col("pln_per_gj") * F.col("pln_eur")
    prices = fill_nulls(
        _join_daily_rates(quotes, monthly_rates), PRODUCT_DAYS, ["pln_eur"], "before"
    ).select(
        "product",
        "price_date",
        "pln_eur",
        eur_per_gj.alias("steam_coal_eur_per_gj"),
        (F.col("pln_per_t") * F.col("pln_eur")).alias("steam_coal_eur_per_t"),
        (eur_per_gj * GJ_PER_KWH).alias("price_eur_per_kwh"),
    )
    _write_changed_prices(load, "coal_price", COAL, prices)


def load_carbon(load: Load) -> None:
    """Update the daily allowance prices, backward-filling non-trading days from the next trading day."""
    entries = json_list("date string, price double")
    quotes = _read_quotes(
        load, "carbon_price", entries, "date", {"eur_per_tco2": F.col("price")}
    )
    _write_changed_prices(
        load, "carbon_price", CARBON, fill_time_gaps(quotes, PRODUCT_DAYS, DAY)
    )


def oil_price_eur(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return daily crude prices per product in USD and EUR, along with the futures price."""
    return load_into(spark, landing_dir, target, load_oil).read(OIL)


def gas_price_eur(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return daily gas prices per product in PLN and EUR."""
    return load_into(spark, landing_dir, target, load_gas).read(GAS)


def coal_price_eur(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return monthly coal prices per product in EUR per GJ, tonne and kWh."""
    return load_into(spark, landing_dir, target, load_coal).read(COAL)


def carbon_price_daily(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return daily emission allowance prices, gap-filled over each product's date range."""
    return load_into(spark, landing_dir, target, load_carbon).read(CARBON)

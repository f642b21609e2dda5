"""Prices and bids: intraday trading, day-ahead prices, capacity auctions and reserve tenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.auctions import parse_auctions, has_horizon
from wattlake.datasets.exchange import trades
from wattlake.datasets.power import read_latest_cells
from wattlake.datasets.reserve import parse_bid_sheets
from wattlake.functions.times import day_of
from wattlake.functions.units import MINUTES_PER_DAY
from wattlake.operators.keys import collect_few
from wattlake.operators.ordered import Series, with_running_totals
from wattlake.session import materialize
from wattlake.sources.landing import Landing, usable
from wattlake.warehouse.wide import MAX_COLUMNS

# Price levels per tendered product. Running totals are computed in chunks of 10 EUR.
MERIT_ORDER = Series(
    ["table_name", "date_from", "product"], "price_eur_mwh", chunk_size=10
)


def _filter_by_horizon(
    landing: Landing, per_auction: DataFrame, *horizons: str
) -> DataFrame:
    """Keep rows whose auction has one of the horizons. Aggregate bids first, as one auction may have very many."""
    return per_auction.join(
        landing.table("auctions").filter(has_horizon(*horizons)),
        "auction_id",
        "left_semi",
    )


def intraday_price_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the volume-weighted, low, high and closing intraday price per country and delivery hour."""
    group_keys = ("country", "delivery_date", "delivery_hour")
    required_cols = [*group_keys, "trade_id", "traded_at", "price_eur", "volume_mw"]
    lines = trades(usable(Landing(spark, landing_dir).texts("exchange_trade"))).select(
        "file_path", "cells", *required_cols
    )
    price = F.col("price_eur")
    volume = F.col("volume_mw")
    return (
        lines.distinct()
        .dropna(subset=required_cols)
        .filter(volume > 0)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_trades"),
            F.sum(volume).alias("volume_mw"),
            (F.sum(price * volume) / F.sum(volume)).alias("weighted_price"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            F.max(F.struct("traded_at", "trade_id", "price_eur"))["price_eur"].alias(
                "last_price"
            ),
        )
    )


def auction_and_day_ahead_prices(
    spark: SparkSession, landing_dir: str, area: str = "CH", border: str = "DE-CH"
) -> DataFrame:
    """Return daily means of an area's day-ahead price and of the capacity price on each corridor of a border."""
    landing = Landing(spark, landing_dir)
    cells = read_latest_cells(landing, "day_ahead_prices").filter(F.col("area") == area)
    day_ahead = cells.select(F.lit("day_ahead"), day_of("ts"), "area", "cell_value")
    auctions = parse_auctions(landing).filter(
        F.col("corridor").contains(border) & F.col("auction_time").isNotNull()
    )
    capacity = auctions.select(
        F.lit("auction"), day_of("auction_time"), "corridor", "auctionprice"
    )
    prices = day_ahead.union(capacity).toDF("kind", "day", "metric", "price")
    return prices.groupBy("kind", "day", "metric").agg(
        F.avg("price").alias("mean_price")
    )


def resold_bid_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count distinct daily and monthly bids, and those among them with resold capacity."""
    landing = Landing(spark, landing_dir)
    counts = (
        landing.table("auction_bids")
        .distinct()
        .groupBy("auction_id")
        .agg(
            F.count("*").alias("distinct_bids"),
            F.count_if(F.col("resoldquantity") != 0).alias("resold_bids"),
        )
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("distinct_bids", "resold_bids")
    )
    return _filter_by_horizon(landing, counts, "daily", "monthly").agg(*totals)


def bid_delivered_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count monthly bids by number of whole days delivered."""
    landing = Landing(spark, landing_dir)
    days = F.expr(f"productminutesdelivered div {MINUTES_PER_DAY}")
    counts = (
        landing.table("auction_bids")
        .groupBy("auction_id", days.alias("days"))
        .agg(F.count(days).alias("n_bids"))
    )
    return (
        _filter_by_horizon(landing, counts, "monthly")
        .groupBy("days")
        .agg(F.sum("n_bids").alias("n_bids"))
    )


def bid_delivered_days_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pivot ``bid_delivered_days`` to a single row with one column per number of days, for pie charts."""
    counts = materialize(bid_delivered_days(spark, landing_dir))
    pivot_values = [
        row.days for row in collect_few(counts.orderBy("days"), MAX_COLUMNS, "columns")
    ]
    return counts.groupBy().pivot("days", pivot_values).sum("n_bids")


def reserve_merit_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the supply curve of each balancing product: offered and cumulative capacity at each price.

    Capacity tenders are ranked by their hourly capacity price and energy tenders by their energy
    price. Bids with no price or no offered capacity are dropped.
    """
    bids = parse_bid_sheets(
        usable(Landing(spark, landing_dir).texts("reserve_bid"))
    ).filter("rejected is null")
    priced_bids = bids.withColumn(
        "price_eur_mwh", F.coalesce("capacity_price_eur_mwh", "energy_price_eur_mwh")
    )
    by_price = priced_bids.dropna(
        subset=["price_eur_mwh", "offered_capacity_mw"]
    ).groupBy(*MERIT_ORDER.keys, "price_eur_mwh")
    offers = materialize(
        by_price.agg(
            F.count("*").alias("n_bids"),
            F.sum("offered_capacity_mw").alias("offered_mw"),
        )
    )
    curves = with_running_totals(offers, MERIT_ORDER, "offered_mw")
    return curves.selectExpr(
        *offers.columns,
        "offered_mw_so_far as cumulative_mw",
        "offered_mw_overall as total_mw",
    )

"""Auctions of cross-border transmission capacity and their bids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.text import identifier
from wattlake.functions.times import TIME_PATTERN, ISO_DATE_PATTERN, iso_time, moment
from wattlake.operators.keys import join_null_safe
from wattlake.plans.loading import Load, load_into
from wattlake.session import materialize
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Table

AUCTIONS = Table(
    "auctions", time="auction_time", grain="year", lookup=("corridor", "horizon")
)
BIDS = Table("bids", time="auction_time", grain="year", routed=True)

WEEKLY_AUCTIONS_START = datetime(2023, 1, 1)


def has_horizon(*horizons: str) -> Column:
    """Check case-insensitively whether an auction's horizon is in ``horizons``, which must be lower case."""
    return F.lower("horizon").isin(*horizons)


def parse_auctions(landing: Landing) -> DataFrame:
    """Deduplicate auctions and parse ``auction_time`` from any of the platform's four date formats."""
    normalized_date = F.regexp_replace(
        "auction_date", rf"^({ISO_DATE_PATTERN})-({TIME_PATTERN})\z", "$1 $2"
    )
    auction_time = iso_time(
        normalized_date, rf"{ISO_DATE_PATTERN}(?: {TIME_PATTERN}(?:\.\d+)?)?"
    )
    return landing.table("auctions").distinct().withColumn("auction_time", auction_time)


def loaded_ranges(auctions: DataFrame) -> DataFrame:
    """Return the auction count and the first and last auction time per corridor and horizon."""
    return auctions.groupBy("corridor", "horizon").agg(
        F.count("*").alias("n_auctions"),
        F.min("auction_time").alias("first_time"),
        F.max("auction_time").alias("last_time"),
    )


def _with_is_due(load: Load, auctions: DataFrame) -> DataFrame:
    """Add ``is_due``: whether an auction is outside the loaded range of its corridor and horizon (null if ineligible)."""
    auction_time = F.col("auction_time")
    is_early_weekly = has_horizon("weekly") & (
        auction_time < moment(WEEKLY_AUCTIONS_START)
    )
    is_eligible = auction_time.isNotNull() & ~has_horizon("intraday") & ~is_early_weekly
    if not load.stored.parts(AUCTIONS):
        return auctions.withColumn("is_due", F.when(is_eligible, True))
    ranges = materialize(loaded_ranges(load.stored.read(AUCTIONS)))
    in_loaded_range = F.coalesce(
        auction_time.between(F.col("first_time"), F.col("last_time")), F.lit(False)
    )
    joined = join_null_safe(auctions, ranges, ["corridor", "horizon"], "left")
    return joined.select(
        *auctions.columns, F.when(is_eligible, ~in_loaded_range).alias("is_due")
    )


def load_auctions(load: Load) -> None:
    """Append new auctions, and append their bids, enriched with the auction time, to one table per horizon.

    Late-arriving or changed auctions and bids within an already loaded range are reported.
    """
    auctions = materialize(_with_is_due(load, parse_auctions(load.landing)))
    bids = load.landing.table("auction_bids")
    source_col = F.col("auction_id").alias("source")
    load.report(
        "auctions",
        auctions.filter("auction_time is null").select(source_col),
        "unreadable date",
    )
    unmatched_ids = (
        bids.select("auction_id").distinct().join(auctions, "auction_id", "left_anti")
    )
    load.report(
        "auction_bids", unmatched_ids.select(source_col), "bids without an auction"
    )
    if load.stored.parts(AUCTIONS):
        skipped_auctions = auctions.filter("not is_due").drop("is_due")
        load.report_late(AUCTIONS, skipped_auctions, "auction_id")
        load.report_late(
            BIDS,
            bids.join(skipped_auctions.select("auction_id"), "auction_id"),
            "auction_id",
        )

    new_auctions = auctions.filter("is_due").drop("is_due")
    load.append(AUCTIONS, new_auctions)
    table_name = F.concat(F.lit("bids_"), identifier("horizon", underscore=" -")).alias(
        "table_name"
    )
    auction_attrs = new_auctions.select(
        table_name, "auction_id", "auction_time", "corridor"
    )
    load.append(
        BIDS,
        bids.join(auction_attrs, "auction_id").select(
            *auction_attrs.columns, *bids.drop("auction_id").columns
        ),
    )


def auction_bid_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the bids of dated, non-intraday auctions with their table name, auction time and corridor."""
    return load_into(spark, landing_dir, target, load_auctions).read(BIDS)

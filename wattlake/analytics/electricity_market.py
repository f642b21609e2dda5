"""Hourly effects of wind power, solar power and cross-border flows on the electricity market.

These analyses combine datasets that are published separately: day-ahead prices, load, generation
and cross-border flows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.areas import listed_areas
from wattlake.datasets.power import read_latest_cells
from wattlake.functions.text import lookup
from wattlake.functions.times import DAY, HOUR, day_of, seconds_between, time_bucket
from wattlake.functions.units import SECONDS_PER_HOUR
from wattlake.operators.ordered import Series, runs
from wattlake.sources.landing import Landing

DEFAULT_TIME_ZONE = "Europe/Berlin"
PEAK_HOURS = range(8, 20)
VARIABLE_RENEWABLES = {
    "solar": "Solar",
    "wind_onshore": "Wind Onshore",
    "wind_offshore": "Wind Offshore",
}
# Maps each hourly metric to its source dataset and column headers.
METRICS = {
    "price": ("day_ahead_prices", ["0"]),
    "load": ("load", ["Actual Load"]),
    **{
        name: ("generation", [label, f"('{label}', 'Actual Aggregated')"])
        for name, label in VARIABLE_RENEWABLES.items()
    },
}


def _hour_bucket() -> Column:
    return time_bucket("ts", HOUR).alias("hour")


def hourly_metrics(landing: Landing, names: Sequence[str]) -> DataFrame:
    """Return one row per area and hour with the mean of each requested metric, or null if it has no values."""
    metric_by_source = {
        f"{METRICS[name][0]}/{header}": name
        for name in names
        for header in METRICS[name][1]
    }
    cells = read_latest_cells(landing, *sorted({METRICS[name][0] for name in names}))
    metric = lookup(F.concat_ws("/", "dataset", "column_label"), metric_by_source)
    metric_values = cells.withColumn("figure", metric).filter(
        "figure is not null and cell_value is not null"
    )
    return metric_values.groupBy("area", _hour_bucket()).agg(
        *(
            F.avg(F.when(F.col("figure") == name, F.col("cell_value"))).alias(name)
            for name in names
        )
    )


def renewable_capture_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute wind and solar capture prices and value factors per area and month.

    ``capture_price`` is the generation-weighted mean price. ``value_factor`` divides it by ``base_price``,
    the mean over all hours with a price; a factor below 1 means generation was skewed towards cheap hours.
    """
    hourly = hourly_metrics(
        Landing(spark, landing_dir), ["price", *VARIABLE_RENEWABLES]
    ).filter("price is not null")
    generation = hourly.unpivot(
        ["area", "hour", "price"], list(VARIABLE_RENEWABLES), "production_type", "mwh"
    )
    monthly = generation.groupBy(
        "area", F.trunc(day_of("hour"), "month").alias("month_start"), "production_type"
    ).agg(
        F.sum("mwh").alias("energy_mwh"),
        F.try_divide(F.sum(F.col("mwh") * F.col("price")), F.sum("mwh")).alias(
            "capture_price"
        ),
        F.avg("price").alias("base_price"),
    )
    value_factor = F.try_divide("capture_price", "base_price")
    return monthly.filter("energy_mwh is not null").withColumn(
        "value_factor", value_factor
    )


def residual_load_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the mean, min, max and steepest ramp-up of residual load (load minus wind and solar) per area and day.

    Hours without a load value are excluded, and missing generation is treated as 0. Ramps are
    measured between consecutive hours of the same day.
    """
    hourly = hourly_metrics(
        Landing(spark, landing_dir), ["load", *VARIABLE_RENEWABLES]
    ).filter("load is not null")
    renewable_output = sum(F.coalesce(name, F.lit(0.0)) for name in VARIABLE_RENEWABLES)
    residuals = hourly.withColumns(
        {"day": day_of("hour"), "residual": F.col("load") - renewable_output}
    )
    day_window = Window.partitionBy("area", "day").orderBy("hour")
    is_consecutive = F.lag("hour").over(day_window) + HOUR == F.col("hour")
    ramp = F.when(
        is_consecutive, F.col("residual") - F.lag("residual").over(day_window)
    )
    return (
        residuals.withColumn("rise", ramp)
        .groupBy("area", "day")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("residual").alias("mean_mw"),
            F.min("residual").alias("lowest_mw"),
            F.max("residual").alias("highest_mw"),
            F.max("rise").alias("steepest_rise_mw"),
        )
    )


def negative_price_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find runs of consecutive hours with negative day-ahead prices in each area.

    Renewable subsidies are suspended during such runs, depending on their length. An hour without a
    price ends a run.
    """
    negative_prices = hourly_metrics(Landing(spark, landing_dir), ["price"]).filter(
        "price < 0"
    )
    return runs(negative_prices, Series(["area"], "hour"), HOUR, "price").selectExpr(
        "area",
        "starts_at as first_hour",
        "ends_at as last_hour",
        "n_steps as n_hours",
        "least as lowest_price",
    )


def border_congestion_income(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute daily congestion income (energy times price spread) per border and direction.

    Only hours with a flow and prices on both sides are included. An hour is adverse if power flowed
    towards the cheaper area.
    """
    landing = Landing(spark, landing_dir)
    cells = read_latest_cells(landing, "crossborder_flows").filter(
        "cell_value is not null"
    )
    flows = cells.groupBy(
        F.col("area").alias("from_area"),
        F.col("column_label").alias("to_area"),
        _hour_bucket(),
    ).agg(F.avg("cell_value").alias("mwh"))
    prices = hourly_metrics(landing, ["price"])
    for side in ("from", "to"):
        flows = flows.join(
            prices.toDF(f"{side}_area", "hour", f"{side}_price"),
            [f"{side}_area", "hour"],
        )
    income = F.col("mwh") * (F.col("to_price") - F.col("from_price"))
    return flows.groupBy("from_area", "to_area", day_of("hour").alias("day")).agg(
        F.count("*").alias("n_hours"),
        F.count_if(income < 0).alias("n_adverse_hours"),
        F.sum("mwh").alias("energy_mwh"),
        F.sum(income).alias("income_eur"),
    )


def day_ahead_base_peak(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute base, peak and off-peak day-ahead prices and the day length per area and local delivery day."""
    landing = Landing(spark, landing_dir)
    prices = read_latest_cells(landing, "day_ahead_prices").filter(
        "cell_value is not null"
    )
    prices_with_tz = prices.join(listed_areas(landing), "area", "left").fillna(
        {"time_zone": DEFAULT_TIME_ZONE}
    )
    utc = F.lit("UTC")
    time_zone = F.col("time_zone")
    price = F.col("cell_value")
    localized_prices = prices_with_tz.withColumn(
        "clock", F.convert_timezone(utc, time_zone, "ts")
    )
    is_peak = F.hour("clock").isin(*PEAK_HOURS)
    daily = localized_prices.groupBy(
        "area", day_of("clock").alias("delivery_day"), time_zone
    ).agg(
        F.count("*").alias("n_prices"),
        F.avg(price).alias("base_price"),
        F.avg(F.when(is_peak, price)).alias("peak_price"),
        F.avg(F.when(~is_peak, price)).alias("offpeak_price"),
    )
    midnight = F.col("delivery_day").cast("timestamp_ntz")
    day_seconds = seconds_between(
        *(
            F.convert_timezone(time_zone, utc, time)
            for time in (midnight, midnight + DAY)
        )
    )
    day_hours = (day_seconds / SECONDS_PER_HOUR).cast("int").alias("day_hours")
    return daily.select(*daily.columns[:3], day_hours, *daily.columns[3:])

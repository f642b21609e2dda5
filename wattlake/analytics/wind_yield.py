"""Wind turbine yield estimates from gridded wind speeds and power curves.

Cross joining turbines with weather rows would be too expensive. Because power curves are piecewise
linear, a segment's energy can be computed from the count and sum of the wind speeds within it.
Both are differences of running totals, which are computed once per country.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.renewables import read_power_curves
from wattlake.datasets.weather import (
    LOCATION_COLUMNS,
    deduplicate_grid,
    map_locations_to_regions,
    read_rounded_grid,
    wind_speed,
)
from wattlake.operators.ordered import Series, with_running_totals
from wattlake.operators.reshape import cross_join_axis, union_with_schema_merge
from wattlake.session import materialize
from wattlake.sources.landing import Landing

# Wind speed bin width in m/s. The result is exact for any width.
SPEED_BIN_WIDTH = 0.01
SPEED_SERIES = Series(["country"], "speed", chunk_size=SPEED_BIN_WIDTH)


def _cell() -> Column:
    return F.floor(F.col("speed") / SPEED_BIN_WIDTH).alias("cell")


def _non_null_curve_points(curves: DataFrame) -> DataFrame:
    """Explode curves to one row per turbine and non-null point. A curve with none gets a single 0 kW point."""
    points = F.arrays_zip("speeds", "powers")
    valid_points = F.filter(
        points, lambda point: point["speeds"].isNotNull() & point["powers"].isNotNull()
    )
    return curves.select(
        "turbine_id", F.inline_outer(valid_points).alias("speed", "kw")
    ).fillna(0.0)


def _speed_counts(wind_speeds: DataFrame, knots: DataFrame) -> DataFrame:
    """Count and sum wind speeds per country, merging speeds in the same bin unless a knot separates them."""
    knot_bounds = materialize(
        knots.groupBy(_cell()).agg(
            F.min("speed").alias("lowest"), F.max("speed").alias("highest")
        )
    )
    speed = F.col("speed")
    min_knot = F.col("lowest")
    max_knot = F.col("highest")
    speed_within_bounds = F.when(speed.between(min_knot, max_knot), speed)
    groups = (
        wind_speeds.select("country", speed, _cell())
        .join(knot_bounds, "cell", "left")
        .groupBy("country", "cell", speed > max_knot, speed_within_bounds)
    )
    counts = groups.agg(
        F.min(speed).alias("speed"),
        F.count("*").alias("hours"),
        F.sum(speed).alias("speeds"),
    )
    return materialize(counts.select("country", "speed", "hours", "speeds"))


def _cumulative_totals_at_knots(knots: DataFrame, counts: DataFrame) -> DataFrame:
    """Return, per country and knot, the ``hours`` at exactly that speed and the running totals up to it."""
    country_knots = cross_join_axis(
        counts.select("country").distinct(), knots
    ).withColumn("is_knot", F.lit(True))
    by_speed = (
        union_with_schema_merge([counts, country_knots])
        .fillna(0)
        .groupBy("country", "speed")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("speeds").alias("speeds"),
            F.max("is_knot").alias("is_knot"),
        )
    )
    return materialize(
        with_running_totals(
            materialize(by_speed), SPEED_SERIES, "hours", "speeds"
        ).filter("is_knot")
    )


def _curve_segments(curves: DataFrame) -> DataFrame:
    """Return curve segments from ``lower`` to ``speed`` with their ``slope``. Each curve's first has zero length."""
    curve_window = Window.partitionBy("turbine_id").orderBy("speed")
    prev_speed = F.lag("speed").over(curve_window)
    slope = F.try_divide(
        F.col("kw") - F.lag("kw").over(curve_window), F.col("speed") - prev_speed
    )
    segments = _non_null_curve_points(curves).withColumns(
        {"lower": prev_speed, "slope": F.coalesce(slope, F.lit(0.0))}
    )
    return segments.filter("lower is distinct from speed").withColumn(
        "lower", F.coalesce("lower", "speed")
    )


def _wind_totals_per_segment(segment_bounds: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the count and sum of wind speeds per country and distinct ``lower`` to ``speed`` segment."""
    lower_totals = totals.selectExpr(
        "country", "speed as lower", "struct(hours_so_far, speeds_so_far) as below"
    )

    def segment_total(name: str) -> Column:
        delta = F.col(f"{name}_so_far") - F.col(f"below.{name}_so_far")
        return (
            F.when(F.col("lower") == F.col("speed"), F.col(name))
            .otherwise(delta)
            .alias(name)
        )

    joined = segment_bounds.join(totals, "speed").join(
        lower_totals, ["country", "lower"]
    )
    return materialize(
        joined.select(
            "country",
            "lower",
            "speed",
            "hours_overall",
            segment_total("hours"),
            segment_total("speeds"),
        )
    )


def mean_outputs(curves: DataFrame, wind_speeds: DataFrame) -> DataFrame:
    """Compute the exact mean power of each turbine over the ``speed`` rows of each ``country``."""
    segments = materialize(_curve_segments(curves))
    knots = segments.select("speed").distinct()
    segment_keys = ["lower", "speed"]
    wind_totals = _wind_totals_per_segment(
        segments.select(*segment_keys).distinct(),
        _cumulative_totals_at_knots(knots, _speed_counts(wind_speeds, knots)),
    )
    kwh = F.expr("if(hours > 0, hours * kw - slope * (hours * speed - speeds), 0)")
    return (
        segments.join(wind_totals, segment_keys)
        .groupBy("country", "turbine_id")
        .agg(
            F.max("hours_overall").alias("n_hours"),
            (F.sum(kwh) / F.max("hours_overall")).alias("mean_kw"),
        )
    )


def country_wind_yield(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate each turbine's mean output per country from its power curve and the wind speed at 10 m."""
    landing = Landing(spark, landing_dir)
    curves = (
        read_power_curves(landing)
        .filter("rejected is null")
        .withColumnRenamed("source", "turbine_id")
    )
    grid = read_rounded_grid(landing)
    countries = map_locations_to_regions(
        landing, grid, F.col("levl_code") == 0
    ).withColumnRenamed("nuts_id", "country")
    wind_speeds = deduplicate_grid(
        grid.withColumn("speed", wind_speed()).filter("speed is not null")
    ).join(countries, LOCATION_COLUMNS)
    return mean_outputs(curves, wind_speeds)

"""Dashboard time series and quality metrics for the electricity system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets import frequency, market
from wattlake.datasets.power import (
    read_latest_cells,
    is_plant,
    net_generation,
    extract_plant_columns,
)
from wattlake.functions.numbers import german_number
from wattlake.functions.times import HOUR, SECOND, day_of, seconds_between, time_bucket
from wattlake.functions.units import SECONDS_PER_HOUR
from wattlake.operators.ordered import Series, runs, with_neighbours
from wattlake.session import materialize
from wattlake.sources.archives import read_text_members
from wattlake.sources.delimited import melt_cells
from wattlake.sources.landing import Landing, usable

# Production types in the generation mix, in chart stacking order.
GENERATION_MIX_COLUMNS = (
    "biomass",
    "fossil_hard_coal",
    "geothermal",
    "nuclear",
    "fossil_brown_coal_lignite",
    "fossil_coal_derived_gas",
    "hydro_run_of_river_and_poundage",
    "waste",
    "hydro_pumped_storage",
    "solar",
    "wind_offshore",
    "wind_onshore",
    "other_renewable",
    "hydro_water_reservoir",
    "fossil_gas",
)
LOWEST_NORMAL_HZ, HIGHEST_NORMAL_HZ = 49.95, 50.05
PLANT_HOURS = Series(["area", "column_label"], "hour")


def generation_mix_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return mean net generation per area and day, with a column for each of fifteen production types."""
    generation = net_generation(
        read_latest_cells(Landing(spark, landing_dir), "generation"), underscore=" /-"
    )
    mix = generation.groupBy("area", day_of("ts").alias("day")).agg(
        *(
            F.avg(F.when(F.col("production_type") == name, F.col("net_mw"))).alias(name)
            for name in GENERATION_MIX_COLUMNS
        )
    )
    return mix.withColumnRenamed("hydro_pumped_storage", "storage")


def market_generation_power(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute mean generated power per zone, local day and energy source from hourly or quarter-hourly energy."""
    files = usable(Landing(spark, landing_dir).texts(market.FEED)).filter(
        F.col("source").startswith("generation/")
    )
    lines = market.parse_market_exports(
        files, lambda header: F.regexp_replace(header, r" \[MWh\]\z", "")
    )
    hours = seconds_between("local_start", "local_end") / SECONDS_PER_HOUR
    cells = melt_cells(
        lines.filter("local_start is not null").withColumn("hours", hours),
        german_number,
    )
    power = F.try_divide("value", "hours")
    return cells.groupBy(
        "zone", day_of("local_start").alias("day"), F.col("label").alias("commodity")
    ).agg(F.avg(power).alias("mean_mw"), F.count(power).alias("n_values"))


def load_forecast_error(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the bias, mean absolute error and root mean squared error of the load forecast per area and day."""
    is_actual = F.expr("dataset = 'load' and column_label = 'Actual Load'")
    is_forecast = F.expr(
        "dataset = 'load_forecast' and column_label = 'Forecasted Load'"
    )
    cells = (
        Landing(spark, landing_dir)
        .table("power_series")
        .filter(is_actual | is_forecast)
    )
    # Select the latest actual and forecast values and pair them in a single aggregation.
    actual, forecast = (
        F.max_by("cell_value", F.when(cond, F.col("fetched_at")))
        for cond in (is_actual, is_forecast)
    )
    errors = (
        cells.groupBy("area", "ts")
        .agg((forecast - actual).alias("error"))
        .filter("error is not null")
    )
    return errors.groupBy("area", day_of("ts").alias("day")).agg(
        F.count("*").alias("n_pairs"),
        F.avg("error").alias("bias_mw"),
        F.avg(F.abs("error")).alias("mae_mw"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_mw"),
    )


def plant_operation_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each power plant's reported and running hours, starts, energy and peak output.

    A start is an hour with output whose previous reported hour had none. Hours without a value are skipped.
    """
    cells = read_latest_cells(Landing(spark, landing_dir), "per_plant").filter(
        is_plant() & F.isnotnull("cell_value")
    )
    hourly_means = cells.groupBy(
        *PLANT_HOURS.keys, time_bucket("ts", HOUR).alias("hour")
    ).agg(F.avg("cell_value").alias("mw"))
    lagged = with_neighbours(
        materialize(hourly_means), PLANT_HOURS, before={"previous_mw": "mw"}
    )
    is_running = F.col("mw") > 0
    plants = lagged.groupBy(*PLANT_HOURS.keys).agg(
        *extract_plant_columns(),
        F.count("*").alias("n_hours"),
        F.count_if(is_running).alias("n_running_hours"),
        F.count_if(is_running & (F.col("previous_mw") <= 0)).alias("n_starts"),
        F.sum("mw").alias("energy_mwh"),
        F.max("mw").alias("peak_mw"),
    )
    return plants.drop(*PLANT_HOURS.keys)


def _frequency_per_second(landing: Landing) -> DataFrame:
    """Return the maximum ``hz`` for each second with data, with ``side`` set if it is outside the normal range."""
    blocks = read_text_members(landing.binaries(frequency.FEED))
    samples = frequency.parse_frequency_samples(blocks.filter("rejected is null"))
    # Mask instead of filtering on the timestamp: predicate pushdown would evaluate the parsing twice.
    valid_hz = F.when(F.isnotnull("date_time"), F.col("frequency"))
    per_second = (
        samples.groupBy("date_time")
        .agg(F.max(valid_hz).alias("hz"))
        .filter("hz is not null")
    )
    side = F.when(F.col("hz") > HIGHEST_NORMAL_HZ, "high").when(
        F.col("hz") < LOWEST_NORMAL_HZ, "low"
    )
    return per_second.withColumn("side", side)


def frequency_quarter_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize grid frequency per 15-minute balancing period: mean, min, max and seconds deviating over 50 mHz."""
    per_second = _frequency_per_second(Landing(spark, landing_dir))
    return per_second.groupBy(
        time_bucket("date_time", HOUR / 4).alias("starts_at")
    ).agg(
        F.count("*").alias("n_seconds"),
        F.count("side").alias("n_abnormal_seconds"),
        F.avg("hz").alias("mean_hz"),
        F.min("hz").alias("lowest_hz"),
        F.max("hz").alias("highest_hz"),
    )


def frequency_excursions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find runs of consecutive seconds in which grid frequency deviated from nominal by more than 50 mHz."""
    abnormal = _frequency_per_second(Landing(spark, landing_dir)).filter(
        "side is not null"
    )
    return runs(
        abnormal, Series(["side"], "date_time", chunk_size=1), SECOND, "hz"
    ).select(
        "starts_at",
        "ends_at",
        "side",
        F.col("n_steps").alias("n_seconds"),
        F.when(F.col("side") == "high", F.col("greatest"))
        .otherwise(F.col("least"))
        .alias("extreme_hz"),
    )

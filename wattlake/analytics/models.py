"""Demand models: heat signatures, typical daily load profiles, household forecasts and appliance states."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.analytics.consumption import half_hour_of_day
from wattlake.datasets.buildings import parse_meter_responses, meter_samples
from wattlake.datasets.households import parse_appliance_logs, read_valid_consumption
from wattlake.functions.text import path_part
from wattlake.functions.times import moment
from wattlake.operators.clustering import k_means, squared_distance, vectors
from wattlake.operators.keys import earliest
from wattlake.operators.ordered import Series, with_position
from wattlake.session import materialize, create_literal_df
from wattlake.sources.landing import Landing, usable
from wattlake.warehouse.store import Dataset, Table, Transaction

TYPICAL_DAYS = Table("typical_days")
FORECAST_MODELS = Table("household_forecast_models")
APPLIANCE_MODELS = Table("appliance_models")

HEATING_LIMIT_CELSIUS = 15
HOURS, SLOTS = 24, 48
# Smoothing kernel weights, keyed by offset in half hours from the forecast slot.
SMOOTHING_WEIGHTS = {-2: 0.15, -1: 0.6, 0: 1.0, 1: 0.6, 2: 0.15}
# Weight of the smoothed prior, as a pseudo-count of readings in the slot.
PRIOR_READINGS = 4
# Relative increase in width from one aggregate power bin to the next.
POWER_BIN_GROWTH = 0.01


def save_model(path: str | None, table: Table, model_df: DataFrame) -> DataFrame:
    """Overwrite a model table in the dataset at ``path``, or in a scratch dataset, and return the stored rows."""
    with Transaction(
        Dataset.open_or_scratch(model_df.sparkSession, path)
    ) as transaction:
        transaction.replace(table, model_df)
    return transaction.result.read(table)


def building_heat_signature(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit each building's base heat load and its slope per degree below the heating limit by least squares."""
    responses = (
        Landing(spark, landing_dir)
        .responses("building_meter")
        .filter(path_part("source", 2) == "waerme")
    )
    valid_samples = meter_samples(parse_meter_responses(responses)).dropna(
        subset=["consumption", "temperatur"]
    )
    samples = earliest(valid_samples, ["bilanzkreis_id", "ts"], "first_day")
    heat = F.col("consumption")
    heating_degrees = F.greatest(
        HEATING_LIMIT_CELSIUS - F.col("temperatur"), F.lit(0.0)
    )
    slope = F.try_divide(F.covar_pop(heat, heating_degrees), F.var_pop(heating_degrees))
    residual_variance = F.var_pop(heat) - slope * F.covar_pop(heat, heating_degrees)
    # A perfect fit leaves only floating-point error, which the square root would amplify.
    is_perfect_fit = residual_variance <= 1e-14 * F.var_pop(heat)
    fits = samples.groupBy("bilanzkreis_id").agg(
        F.count("*").alias("n_samples"),
        (F.avg(heat) - slope * F.avg(heating_degrees)).alias("base_kwh"),
        slope.alias("kwh_per_degree"),
        F.when(is_perfect_fit, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse_kwh"),
        (F.min(heating_degrees) < F.max(heating_degrees)).alias("varies"),
    )
    return fits.filter("varies").drop("varies")


def daily_load_shapes(readings: DataFrame) -> DataFrame:
    """Compute ``shape``, the mean hourly load normalized to sum to 1, for households with data in all 24 hours."""
    hourly_means_sql = ", ".join(
        f"avg(if(hour = {hour}, energy_kwh, null))" for hour in range(HOURS)
    )
    households = (
        readings.withColumn("hour", F.hour("read_at"))
        .groupBy("lclid")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(f"array({hourly_means_sql})").alias("means"),
        )
    )
    households = households.withColumn(
        "total", F.aggregate("means", F.lit(0.0), lambda total, mean: total + mean)
    )
    shape = F.transform("means", lambda mean: mean / F.col("total"))
    return households.filter("total > 0").select(
        "lclid", "n_values", shape.alias("shape")
    )


def household_profile_clusters(
    spark: SparkSession,
    landing_dir: str,
    n_clusters: int = 4,
    target: str | None = None,
) -> DataFrame:
    """Cluster daily load shapes, save the centroids, and return each household's cluster and centroid distance."""
    shapes = materialize(
        daily_load_shapes(read_valid_consumption(Landing(spark, landing_dir)))
    )
    cluster, centroids = k_means(shapes, "shape", HOURS, n_clusters)
    typical_days = create_literal_df(
        spark, enumerate(centroids.tolist()), "cluster int, shape array<double>"
    )
    save_model(target, TYPICAL_DAYS, typical_days)
    distance = F.sqrt(squared_distance("shape", F.get(vectors(centroids), "cluster")))
    return (
        shapes.withColumn("cluster", cluster)
        .withColumn("distance", distance)
        .drop("shape")
    )


def fit_forecasts(train_df: DataFrame) -> DataFrame:
    """Fit the overall mean and expected kWh per half hour for households with at least a day's worth of readings.

    Each slot's mean is shrunk towards a weighted mean of the surrounding slots, more strongly when it
    has fewer readings. Slots with no nearby readings fall back to the household mean.
    """
    slots = train_df.groupBy("lclid", half_hour_of_day("read_at")).agg(
        F.struct(F.sum("energy_kwh").alias("total"), F.count("*").alias("count")).alias(
            "sums"
        )
    )
    households = slots.groupBy("lclid").agg(
        F.sum("sums.count").alias("n_readings"),
        (F.sum("sums.total") / F.sum("sums.count")).alias("baseline_kwh"),
        F.map_from_entries(F.collect_list(F.struct("slot", "sums"))).alias("slots"),
    )

    def get_slot_stat(name: str, slot: Column) -> Column:
        return F.coalesce(
            F.try_element_at("slots", F.pmod(slot, SLOTS))[name], F.lit(0)
        )

    def estimate_slot_kwh(slot: Column) -> Column:
        weighted_total, weighted_count = (
            sum(
                weight * get_slot_stat(name, slot + offset)
                for offset, weight in SMOOTHING_WEIGHTS.items()
            )
            for name in ("total", "count")
        )
        prior = F.coalesce(F.try_divide(weighted_total, weighted_count), "baseline_kwh")
        mean = (get_slot_stat("total", slot) + PRIOR_READINGS * prior) / (
            get_slot_stat("count", slot) + PRIOR_READINGS
        )
        return F.greatest(mean, F.lit(0.0))

    daily_profile = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)), estimate_slot_kwh
    )
    return households.filter(F.col("n_readings") >= SLOTS).select(
        "lclid", "baseline_kwh", daily_profile.alias("expected_day")
    )


def forecast(models: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``baseline_kwh`` and ``forecast_kwh`` to readings, dropping households without a model."""
    forecast_kwh = F.get("expected_day", half_hour_of_day("read_at"))
    return (
        readings.join(models, "lclid")
        .withColumn("forecast_kwh", forecast_kwh)
        .drop("expected_day")
    )


def household_load_forecast(
    spark: SparkSession,
    landing_dir: str,
    train_until: datetime = datetime(2013, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Fit and save a model per household on readings before ``train_until``, and forecast the remaining ones."""
    readings = (
        read_valid_consumption(Landing(spark, landing_dir))
        .groupBy("lclid", "read_at")
        .agg(F.max("energy_kwh").alias("energy_kwh"))
    )
    is_training = F.col("read_at") < moment(train_until)
    models = save_model(
        target, FORECAST_MODELS, fit_forecasts(readings.filter(is_training))
    )
    return forecast(
        models,
        readings.filter(~is_training).withColumnRenamed("energy_kwh", "actual_kwh"),
    )


def fit_thresholds(train_df: DataFrame) -> DataFrame:
    """Find the aggregate power threshold ``on_above_w`` that best predicts ``actual_on`` for each house.

    Samples are pre-aggregated into logarithmic power bins, leaving at most a few thousand rows per house.
    """
    bins = train_df.groupBy(
        "house", F.floor(F.asinh("aggregate_w") / POWER_BIN_GROWTH)
    ).agg(
        F.min("aggregate_w").alias("least"),
        F.max("aggregate_w").alias("greatest"),
        F.sum(F.when(F.col("actual_on"), 1).otherwise(-1)).alias("vote"),
    )
    desc_window = Window.partitionBy("house").orderBy(F.desc("least"))
    candidates = bins.select(
        "house",
        F.sum("vote").over(desc_window).alias("gain"),
        F.coalesce(
            (F.col("least") + F.lead("greatest").over(desc_window)) / 2,
            F.lit(float("-inf")),
        ).alias("cut"),
    )
    best_threshold = F.max(F.when(F.col("gain") > 0, F.struct("gain", "cut")))["cut"]
    return candidates.groupBy("house").agg(
        F.coalesce(best_threshold, F.lit(float("inf"))).alias("on_above_w")
    )


def detect_states(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``predicted_on`` to aggregate power samples, defaulting to false for houses without a model."""
    is_on = F.coalesce(F.col("aggregate_w") > F.col("on_above_w"), F.lit(False))
    return (
        samples.join(models, "house", "left")
        .withColumn("predicted_on", is_on)
        .drop("on_above_w")
    )


def appliance_state_detection(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Train on the first 70% of each house's log and predict its main appliance's on/off state for the rest."""
    lines = parse_appliance_logs(
        usable(Landing(spark, landing_dir).texts("appliance_load"))
    )
    labelled = lines.select(
        "house",
        "ts",
        "aggregate_w",
        (F.col("appliance1") > 0).alias("actual_on"),
        "line_no",
    )
    samples = materialize(
        earliest(labelled.dropna(), ["house", "ts"], "line_no").drop("line_no")
    )
    numbered = materialize(
        with_position(
            samples, Series(["house"], "ts", chunk_size=7), "position", "length"
        )
    )
    is_training = F.expr("position <= length * 7 div 10")
    models = save_model(
        target, APPLIANCE_MODELS, fit_thresholds(numbered.filter(is_training))
    )
    return detect_states(models, numbered.filter(~is_training)).select(
        "house", "ts", "actual_on", "predicted_on"
    )

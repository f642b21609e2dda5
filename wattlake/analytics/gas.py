"""Dashboard series and network topology for gas transmission."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.gas import (
    READING_KEY,
    READINGS,
    get_latest_readings,
    parse_list_pages,
    merge_readings,
)
from wattlake.datasets.weather import (
    LOCATION_COLUMNS,
    VARIABLES,
    deduplicate_grid,
    map_locations_to_regions,
    read_rounded_grid,
)
from wattlake.functions.numbers import number
from wattlake.functions.text import empty_as_null, path_part
from wattlake.functions.times import HOUR, day_of, moment, seconds_between, time_bucket
from wattlake.functions.units import SECONDS_PER_HOUR, ZERO_CELSIUS_IN_KELVIN
from wattlake.operators.graph import connected_components
from wattlake.operators.keys import repartition_by_key
from wattlake.session import materialize
from wattlake.sources.landing import Landing
from wattlake.warehouse.store import Dataset, Transaction


def selectable_operators(dataset: Dataset) -> DataFrame:
    """Return the distinct operators with stored readings."""
    return dataset.read(READINGS).select("operatorkey").distinct()


def selectable_points(dataset: Dataset, operator: str) -> DataFrame:
    """Return an operator's points, each with its latest non-null label."""
    readings = dataset.read(READINGS).filter(F.col("operatorkey") == operator)
    label_updated_at = F.when(F.col("pointlabel").isNotNull(), F.col("lastupdate"))
    return readings.groupBy("pointkey").agg(
        F.max_by("pointlabel", label_updated_at).alias("pointlabel")
    )


def flow_and_allocation(
    dataset: Dataset, operator: str, start: datetime, end: datetime
) -> DataFrame:
    """Pivot an operator's stored flows and allocations into columns, reading only the days in the range."""
    tables = {"physical": "physical_flow", "allocation": "allocation"}
    readings = dataset.only(lambda part: part.member in tables.values()).read(
        READINGS, between=(start, end)
    )
    table = F.col("table_name")
    value = F.col("flow_value")
    return (
        readings.filter(F.col("operatorkey") == operator)
        .groupBy("pointkey", "directionkey", "periodfrom")
        .agg(
            *(
                F.max(F.when(table == member, value)).alias(name)
                for name, member in tables.items()
            )
        )
    )


def gas_operator_lookup(
    spark: SparkSession,
    landing_dir: str,
    operator: str = "DE-NET-00000000",
    start: datetime = datetime(2024, 3, 25),
    end: datetime = datetime(2024, 4, 2),
    target: str | None = None,
) -> DataFrame:
    """Upsert only an operator's landed flows and allocations from ``start`` to ``end``, then query them."""
    predicate = (F.col("operatorkey") == operator) & F.col("periodfrom").between(
        moment(start), moment(end)
    )
    flows = (
        Landing(spark, landing_dir)
        .table("gas_flows")
        .filter("indicator_name in ('Physical Flow', 'Allocation')")
    )
    with Transaction(Dataset.open_or_scratch(spark, target)) as transaction:
        merge_readings(transaction, flows.filter(predicate))
    return flow_and_allocation(transaction.result, operator, start, end)


def gas_entry_rate_and_temperature(
    spark: SparkSession, landing_dir: str, country: str = "DE", bucket_hours: int = 6
) -> DataFrame:
    """Join a country's gas inflow in kWh per hour with its mean air temperature, which drives demand."""
    landing = Landing(spark, landing_dir)
    bucket_width = bucket_hours * HOUR
    flows = get_latest_readings(landing.table("gas_flows"), "Physical Flow")
    inflows = flows.filter(
        (F.col("directionkey") == "entry") & F.col("operatorkey").startswith(country)
    )
    rates = inflows.groupBy(
        time_bucket("periodfrom", bucket_width).alias("bucket_start")
    ).agg((F.sum("flow_value") / bucket_hours).alias("flow_kwh_per_h"))
    grid = read_rounded_grid(landing)
    locations = map_locations_to_regions(landing, grid, F.col("area_code") == country)
    country_grid = deduplicate_grid(
        grid.dropna(subset=VARIABLES).join(locations, LOCATION_COLUMNS, "left_semi")
    )
    hourly = country_grid.groupBy("valid_time").agg(F.avg("t2m").alias("t2m"))
    temperatures = hourly.groupBy(
        time_bucket("valid_time", bucket_width).alias("bucket_start")
    ).agg((F.avg("t2m") - ZERO_CELSIUS_IN_KELVIN).alias("temp_c"))
    return rates.filter("flow_kwh_per_h is not null").join(
        temperatures, "bucket_start", "full"
    )


def gas_firm_capacity_by_operator(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sum firm technical capacity per day and operator label across all points and both directions."""
    readings = get_latest_readings(
        Landing(spark, landing_dir).table("gas_flows"), "Firm Technical"
    )
    return readings.groupBy(day_of("periodfrom").alias("day"), "operatorlabel").agg(
        F.sum("flow_value").alias("capacity_kwh"), F.count("*").alias("n_readings")
    )


def gas_point_flow_and_allocation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return total flow and mean allocation per day and point as chart series named by direction."""
    readings = get_latest_readings(
        Landing(spark, landing_dir).table("gas_flows"), "Physical Flow", "Allocation"
    )
    is_flow = F.col("indicator_name") == "Physical Flow"
    by_day = readings.filter("pointlabel is not null").groupBy(
        day_of("periodfrom").alias("day"),
        "pointlabel",
        "indicator_name",
        "directionkey",
    )
    series = by_day.agg(
        F.concat(F.when(is_flow, "phys_").otherwise("alloc_"), "directionkey").alias(
            "metric"
        ),
        F.when(is_flow, F.sum("flow_value"))
        .otherwise(F.avg("flow_value"))
        .alias("value"),
    )
    return series.drop("indicator_name", "directionkey")


def gas_operator_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute daily entry and exit totals and the cumulative surplus for each operator's network.

    A steadily growing surplus indicates consumption, storage or points that do not report.
    """
    readings = get_latest_readings(
        Landing(spark, landing_dir).table("gas_flows"), "Physical Flow"
    )

    def sum_flow(direction: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("directionkey") == direction, F.col("flow_value"))),
            F.lit(0.0),
        )

    daily = readings.groupBy("operatorkey", day_of("periodfrom").alias("day")).agg(
        sum_flow("entry").alias("entry_kwh"), sum_flow("exit").alias("exit_kwh")
    )
    # Window partitions stay small: each operator has one row per day, regardless of its number of readings.
    cumulative_window = Window.partitionBy("operatorkey").orderBy("day")
    return daily.withColumn(
        "surplus_so_far_kwh",
        F.sum(F.col("entry_kwh") - F.col("exit_kwh")).over(cumulative_window),
    )


def gas_revision_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile revision frequency, size and delay per operator and indicator, to size the refetch lookback window.

    Revision size is the absolute difference between a reading's first and last value. Delays are
    measured from the start of the reading's period.
    """
    readings = (
        repartition_by_key(Landing(spark, landing_dir).table("gas_flows"), READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.min("lastupdate").alias("published"),
            F.max("lastupdate").alias("settled"),
            F.abs(
                F.max_by("flow_value", "lastupdate")
                - F.min_by("flow_value", "lastupdate")
            ).alias("change"),
        )
    )
    is_revised = F.col("settled") > F.col("published")
    return readings.groupBy("indicator_name", "operatorkey").agg(
        F.count("*").alias("n_readings"),
        F.count_if(is_revised).alias("n_revised"),
        F.avg(F.when(is_revised, F.col("change"))).alias("mean_revision_kwh"),
        (F.avg(seconds_between("periodfrom", "published")) / SECONDS_PER_HOUR).alias(
            "mean_hours_to_publish"
        ),
        (F.max(seconds_between("periodfrom", "settled")) / SECONDS_PER_HOUR).alias(
            "most_hours_to_settle"
        ),
    )


def gas_operator_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each operator's points with their latest label, directions and time range, for dashboard filters."""
    flows = Landing(spark, landing_dir).table("gas_flows")
    variants = flows.groupBy(
        "operatorkey", "pointkey", "directionkey", "pointlabel"
    ).agg(
        F.max("lastupdate").alias("lastupdate"),
        F.min("periodfrom").alias("first"),
        F.max("periodfrom").alias("last"),
    )
    timestamped_label = F.when(
        F.col("pointlabel") != "", F.struct("lastupdate", "pointlabel")
    )
    return variants.groupBy("operatorkey", "pointkey").agg(
        F.max(timestamped_label)["pointlabel"].alias("pointlabel"),
        F.bool_or(F.col("directionkey") == "entry").alias("has_entry"),
        F.bool_or(F.col("directionkey") == "exit").alias("has_exit"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
    )


def _read_interconnections(landing: Landing, *fields: str) -> DataFrame:
    """Read the given fields from all landed interconnection records, converting empty strings to null."""
    pages = parse_list_pages(
        landing.responses("gas_reference").filter(
            path_part("source", 1) == "Interconnections"
        )
    )
    records = pages.select(F.explode("content").alias("record"))
    return records.select(
        *(
            empty_as_null(F.try_element_at("record", F.lit(name))).alias(name)
            for name in fields
        )
    )


def gas_interconnection_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the interconnection points that have map coordinates, each with its total entry flow."""
    landing = Landing(spark, landing_dir)
    records = _read_interconnections(landing, "pointKey", "pointTpMapX", "pointTpMapY")
    points = records.select(
        "pointKey", number("pointTpMapX"), number("pointTpMapY")
    ).toDF("pointkey", "x", "y")
    inflows = get_latest_readings(landing.table("gas_flows"), "Physical Flow").filter(
        "directionkey = 'entry'"
    )
    totals = inflows.groupBy("pointkey").agg(F.sum("flow_value").alias("entry_kwh"))
    return points.dropna().distinct().join(totals, "pointkey", "left")


def gas_network_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each operator's connected component in the interconnection graph, with the component's size."""
    endpoint_cols = ("fromOperatorKey", "toOperatorKey")
    edges = _read_interconnections(Landing(spark, landing_dir), *endpoint_cols)
    operators = materialize(
        connected_components(materialize(edges), *endpoint_cols).toDF(
            "operatorkey", "network"
        )
    )
    component_sizes = materialize(
        operators.groupBy("network").agg(F.count("*").alias("network_size"))
    )
    return operators.join(component_sizes, "network").select(
        "operatorkey", "network", "network_size"
    )

"""GRIB weather ingestion: decode messages and aggregate them to hourly regional means.

A ``grib_bundle`` contains the reanalysis variables for one tile, and a ``grib_series`` contains one
variable on a coarser grid. Values from all files are retained, so an older file's values apply
again when a newer, overlapping file is replaced.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.weather import (
    HOURLY_GRID,
    LOCATION_COLUMNS,
    GRID_KEY,
    VARIABLES,
    get_affected_time_range,
    select_hourly_measures,
    region_map,
    round_coordinates,
    with_wind_and_radiation,
)
from wattlake.functions.times import DAY
from wattlake.operators.keys import latest
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import UNBOUNDED_RANGE, TimeRange, in_time_ranges
from wattlake.plans.loading import Load, load_into
from wattlake.session import task_count_for_rows
from wattlake.sources import grib
from wattlake.sources.landing import GRIB_FILES
from wattlake.warehouse.store import (
    WRITE_PARTITION_COLUMNS,
    Table,
    repartition_for_write,
)

BUNDLE, SERIES = FEEDS = ("grib_bundle", "grib_series")
CELL_KEY = ("feed", *GRID_KEY, "variable")
MEAN_KEY = ("feed", "valid_time", "nuts_id", "variable")

GRID_VALUES = Table("grid_values", time="valid_time", lookup=("feed", "variable"))
VARIABLE_MEANS = Table(
    "variable_means", time="valid_time", key=MEAN_KEY, lookup=("nuts_id",)
)


def load_grid_values(load: Load) -> int:
    """Decode new and refetched GRIB files into one row per timestamp, location and variable. Return the row count."""
    files_df = load.changed_files(FEEDS, GRID_VALUES, log=GRIB_FILES)
    fields_df = load.accept(F.col("feed"), grib.read_fields(files_df))
    n_points = F.size("packed")
    # Shuffle the messages while still packed, and explode them into rows only in the write tasks.
    repartitioned_df = repartition_for_write(
        GRID_VALUES,
        fields_df,
        ["source", "line_no"],
        weight=F.greatest(n_points, F.lit(1)),
    )
    values_df = round_coordinates(grib.grid_values(repartitioned_df))
    load.append(
        GRID_VALUES,
        values_df.select(
            *CELL_KEY,
            "value",
            F.col("source").alias("file_path"),
            "serial",
            *WRITE_PARTITION_COLUMNS,
        ),
    )
    return fields_df.select(F.sum(n_points)).first()[0] or 0


def get_latest_values(values_df: DataFrame) -> DataFrame:
    """Return each cell's value from the latest file that covers it, dropping the cell if that value is null."""
    return (
        latest(values_df.select(*CELL_KEY, "value", "serial"), CELL_KEY, "serial")
        .drop("serial")
        .filter("value is not null")
    )


def _pivot_complete_hours(values_df: DataFrame) -> DataFrame:
    """Pivot bundle values to one row per timestamp and location, with a column per main variable.

    Remaining variables are collected in ``other_values``. Rows missing a main variable are dropped.
    """
    variable = F.col("variable")
    hourly_df = (
        values_df.filter(F.col("feed") == BUNDLE)
        .groupBy(*GRID_KEY)
        .agg(
            *(
                F.max(F.when(variable == name, F.col("value"))).alias(name)
                for name in VARIABLES
            ),
            F.collect_list(
                F.when(~variable.isin(VARIABLES), F.struct("variable", "value"))
            ).alias("other_values"),
        )
    )
    return hourly_df.dropna(subset=VARIABLES)


def _compute_region_means(
    hourly_df: DataFrame,
    series_df: DataFrame,
    region_map_df: DataFrame,
    n_partitions: int,
) -> DataFrame:
    """Compute regional means of the hourly bundle rows and the series values.

    An input partition has few locations per region, so partial aggregation would buffer a sum for nearly
    every value and region. Repartitioning by timestamp and variable first lets a region's values share one buffer.
    """
    variables = (*VARIABLES, "wind_speed", "ghi")
    main_values = F.array(
        *(
            F.struct(F.lit(name).alias("variable"), F.col(name).alias("value"))
            for name in variables
        )
    )
    bundle_df = hourly_df.join(region_map_df, LOCATION_COLUMNS).select(
        F.lit(BUNDLE).alias("feed"),
        "valid_time",
        F.inline(F.concat(main_values, "other_values")),
        "nuts_ids",
    )
    first_regions_df = region_map_df.filter(
        F.array_contains("nuts_ids", F.col("nuts"))
    ).withColumn("nuts_ids", F.array("nuts"))
    values_df = bundle_df.union(
        series_df.join(first_regions_df, LOCATION_COLUMNS).select(*bundle_df.columns)
    )
    regional_df = values_df.repartition(
        n_partitions, "valid_time", "variable"
    ).withColumn("nuts_id", F.explode("nuts_ids"))
    return regional_df.groupBy(*MEAN_KEY).agg(
        F.count("*").alias("n_places"), F.avg("value").alias("mean_value")
    )


def _overwrite_times(
    load: Load, table: Table, time_range: TimeRange, df: DataFrame
) -> None:
    first_period = table.period_of(time_range[0])
    last_period = table.period_of(time_range[1] - datetime.resolution)
    affected_snapshot = load.stored.only(
        lambda part: first_period <= (part.period or "") <= last_period
    )
    if stale_parts := set(affected_snapshot.parts(table)):
        df = df.unionByName(
            affected_snapshot.read(table).filter(
                ~in_time_ranges(table.time, [time_range])
            )
        )
    load.rewrite(table, stale_parts, df)


def load_region_weather(load: Load) -> None:
    """Decode the GRIB files, then recompute the hourly grid and regional means for the affected days.

    A bundle location counts toward every region that contains it, and a series location only toward the first.
    """
    n_values = load_grid_values(load)
    if load.stored.parts(GRID_VALUES):
        n_values += load.stored.read(GRID_VALUES).count()
    staged = load.staged()
    # Cell keys are nearly unique, so repartition before aggregating. One shuffle serves both deduplication and pivot.
    # Each task then holds every cell twice: in the partial and in the final aggregation.
    n_partitions = task_count_for_rows(load.spark, 2 * n_values)
    values_df = get_latest_values(
        staged.read(GRID_VALUES).repartition(n_partitions, *GRID_KEY)
    )
    time_range = UNBOUNDED_RANGE
    changed_df = staged.read(GRID_VALUES)
    if VARIABLE_MEANS in load.stored:
        snapshot_diffs = [staged.since(load.stored), load.stored.since(staged)]
        changed_days = sorted(
            datetime.fromisoformat(part.period)
            for diff in snapshot_diffs
            for part in diff.parts(GRID_VALUES)
        )
        if not changed_days:
            return
        changed_df = union_with_schema_merge(
            diff.read(GRID_VALUES) for diff in snapshot_diffs
        )
        changed_bundle_df = changed_df.filter(F.col("feed") == BUNDLE)
        time_range = get_affected_time_range(
            _pivot_complete_hours(values_df),
            changed_bundle_df,
            (changed_days[0], changed_days[-1] + DAY),
        )
    region_map_df = region_map(load, changed_df)

    hourly_df = load.shared(
        with_wind_and_radiation(_pivot_complete_hours(values_df), time_range)
    )
    _overwrite_times(load, HOURLY_GRID, time_range, select_hourly_measures(hourly_df))
    series_df = values_df.filter(
        (F.col("feed") == SERIES) & in_time_ranges("valid_time", [time_range])
    )
    _overwrite_times(
        load,
        VARIABLE_MEANS,
        time_range,
        _compute_region_means(hourly_df, series_df, region_map_df, n_partitions),
    )


def weather_grib_decode(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the GRIB files and return the latest value per feed, timestamp, location and variable."""
    return get_latest_values(
        load_into(spark, landing_dir, target, load_grid_values).read(GRID_VALUES)
    )


def grib_region_weather(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load the GRIB files and return hourly regional means of every variable, plus wind speed and hourly radiation."""
    return load_into(spark, landing_dir, target, load_region_weather).read(
        VARIABLE_MEANS
    )

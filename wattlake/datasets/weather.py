"""Gridded weather: hourly values per location, regional means, and location-to-area mappings."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.datasets.regions import NO_REGION, read_geometries
from wattlake.functions.text import lookup
from wattlake.functions.times import DAY
from wattlake.operators.keys import earliest, latest, unseen
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.operators.spatial import join_shapes, with_first_shape
from wattlake.plans.ledgers import UNBOUNDED_RANGE, TimeRange, overlaps, in_time_ranges
from wattlake.plans.loading import Load, load_into
from wattlake.session import materialize
from wattlake.sources.landing import Landing
from wattlake.warehouse.merging import refresh
from wattlake.warehouse.store import Table

LOCATION_COLUMNS = ["latitude", "longitude"]
GRID_KEY = ("valid_time", *LOCATION_COLUMNS)
VARIABLES = ["u10", "v10", "t2m", "ssr", "tp"]

RAW_GRID = Table(
    "raw_grid", time="valid_time", key=GRID_KEY, lookup=tuple(LOCATION_COLUMNS)
)
HOURLY_GRID = Table(
    "hourly_grid", time="valid_time", key=GRID_KEY, lookup=tuple(LOCATION_COLUMNS)
)
REGION_MEANS = Table(
    "region_means",
    "valid_time",
    "month",
    key=("valid_time", "nuts_id"),
    lookup=("nuts_id",),
)
FIRST_REGION_MEANS = Table(
    "first_region_means",
    "valid_time",
    "month",
    key=("valid_time", "nuts"),
    lookup=("nuts",),
)
REGION_MAP = Table("region_map", key=tuple(LOCATION_COLUMNS))
GRID_POSTCODES = Table("place_postcodes")

START_TIME = datetime(2022, 1, 1)
PUBLICATION_DELAY = timedelta(days=2)
HOURLY_MEASURES = (
    "temp_air",
    "ghi",
    "wind_zonal",
    "wind_meridional",
    "wind_speed",
    "precipitation",
)
MEASURE_NAMES = {
    "t2m": "temp_air",
    "ssr": "radiation",
    "u10": "wind_zonal",
    "v10": "wind_meridional",
    "tp": "precipitation",
}
NO_POSTCODE = "0"
# Offshore locations get a synthetic postcode for their sea. Earlier layers take precedence.
SEA_CODES = {"baltic": "100001", "nordic": "100000"}
POSTCODE_LAYERS = [*SEA_CODES, "postcode"]


def round_coordinates(grid: DataFrame) -> DataFrame:
    """Round coordinates to two decimals to remove single-precision noise."""
    return grid.withColumns(
        {name: F.rint(F.col(name) * 100) / 100 for name in LOCATION_COLUMNS}
    )


def read_rounded_grid(landing: Landing) -> DataFrame:
    """Read the full grid from the landing zone and apply :func:`round_coordinates`."""
    return round_coordinates(landing.table("weather_grid"))


def deduplicate_grid(grid: DataFrame) -> DataFrame:
    """Deduplicate by timestamp and location. Rows with the same key are assumed to be identical."""
    return grid.dropDuplicates(list(GRID_KEY))


def wind_speed() -> Column:
    """Return the magnitude of the wind vector at a height of ten metres."""
    return F.sqrt(F.col("u10") * F.col("u10") + F.col("v10") * F.col("v10"))


def _find_nearest_rows(
    hours: DataFrame,
    locations_df: DataFrame,
    primary_range: TimeRange,
    fallback_range: TimeRange,
    row_selector: Callable[..., DataFrame],
    loaded_ranges: Sequence[TimeRange],
) -> DataFrame:
    """Select one row per location from ``primary_range`` using ``row_selector``.

    ``fallback_range`` is scanned only if some locations have no match and it overlaps ``loaded_ranges``.
    """

    def find_in_range(keys_df: DataFrame, times: TimeRange) -> DataFrame:
        candidates_df = hours.filter(in_time_ranges("valid_time", [times])).select(
            *GRID_KEY, "ssr"
        )
        return materialize(
            keys_df.join(
                row_selector(candidates_df, LOCATION_COLUMNS, "valid_time"),
                LOCATION_COLUMNS,
                "left",
            )
        )

    nearest_df = find_in_range(
        locations_df.select(*LOCATION_COLUMNS).distinct(), primary_range
    )
    unmatched_df = nearest_df.filter("valid_time is null").select(*LOCATION_COLUMNS)
    if overlaps(fallback_range, loaded_ranges) and not unmatched_df.isEmpty():
        nearest_df = nearest_df.union(find_in_range(unmatched_df, fallback_range))
    return nearest_df.dropna()


def get_affected_time_range(
    hours: DataFrame,
    locations_df: DataFrame,
    changed: TimeRange,
    loaded_ranges: Sequence[TimeRange] = (UNBOUNDED_RANGE,),
) -> TimeRange:
    """Extend the ``changed`` range to include each location's next row, whose radiation depends on the preceding row.

    The lookahead is skipped unless ``loaded_ranges`` extends past ``changed``.
    """
    start, end = changed
    if not overlaps((end, datetime.max), loaded_ranges):
        return changed
    next_df = _find_nearest_rows(
        hours,
        locations_df,
        (end, end + DAY),
        (end + DAY, datetime.max),
        earliest,
        loaded_ranges,
    )
    max_time = next_df.select(F.max("valid_time")).first()[0]
    return start, max_time + datetime.resolution if max_time else end


def with_wind_and_radiation(
    hours: DataFrame,
    times: TimeRange,
    loaded_ranges: Sequence[TimeRange] = (UNBOUNDED_RANGE,),
) -> DataFrame:
    """Return the rows within ``times`` with ``wind_speed`` and ``ghi`` added.

    ``hours`` must have no missing variables and be unique by timestamp and location.

    Source radiation is cumulative from 01:00 to the next midnight, so ``ghi`` is the increase since the
    location's previous row. Each location has at most one row per hour, which bounds its window partition.
    The lookback is skipped unless ``loaded_ranges`` includes timestamps before ``times``.
    """
    in_range, (start, _) = in_time_ranges("valid_time", [times]), times
    df = hours.filter(in_range)
    if overlaps((datetime.min, start), loaded_ranges):
        previous_df = _find_nearest_rows(
            hours,
            df,
            (start - DAY, start),
            (datetime.min, start - DAY),
            latest,
            loaded_ranges,
        )
        df = df.unionByName(previous_df, allowMissingColumns=True)
    ssr_delta = F.col("ssr") - F.lag("ssr").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("valid_time")
    )
    radiation = F.greatest(F.when(F.hour("valid_time") != 0, ssr_delta), F.lit(0.0))
    return df.withColumns({"ghi": radiation, "wind_speed": wind_speed()}).filter(
        in_range
    )


def select_hourly_measures(hours: DataFrame) -> DataFrame:
    """Project the output of :func:`with_wind_and_radiation` to the hourly grid schema."""
    return hours.withColumnsRenamed(MEASURE_NAMES).select(*GRID_KEY, *HOURLY_MEASURES)


def _read_region_geometries(
    landing: Landing, condition: Column | bool = True
) -> DataFrame:
    geometries_df = read_geometries(
        landing, F.expr("layer = 'nuts' and area_code is not null") & condition
    )
    return geometries_df.select(
        "shape_id", F.col("area_code").alias("nuts_id"), "geometry"
    )


def map_locations_to_regions(
    landing: Landing, grid: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Map each grid location to every ``nuts_id`` whose geometry contains it.

    The spatial join runs on distinct locations, so the hourly rows need only an equi-join with the result.
    """
    matches_df = join_shapes(
        grid.select(*LOCATION_COLUMNS).distinct(),
        _read_region_geometries(landing, condition),
    )
    return materialize(matches_df.drop("shape_id").distinct())


def region_map(load: Load, grid: DataFrame) -> DataFrame:
    """Append new grid locations to the stored region mapping and return the full mapping.

    Each location maps to all regions that contain it (``nuts_ids``) and to the first of them (``nuts``).
    """
    locations_df = grid.select(*LOCATION_COLUMNS).distinct()
    staged = load.staged()
    if REGION_MAP in staged:
        locations_df = locations_df.join(
            staged.read(REGION_MAP), LOCATION_COLUMNS, "left_anti"
        )
        if locations_df.isEmpty():
            return staged.read(REGION_MAP)
    location_regions_df = join_shapes(
        locations_df, _read_region_geometries(load.landing)
    ).unionByName(locations_df, allowMissingColumns=True)
    first_region = F.coalesce(F.min_by("nuts_id", "shape_id"), F.lit(NO_REGION))
    load.append(
        REGION_MAP,
        location_regions_df.groupBy(*LOCATION_COLUMNS).agg(
            first_region.alias("nuts"), F.collect_set("nuts_id").alias("nuts_ids")
        ),
    )
    return load.staged().read(REGION_MAP)


def load_raw_grid(load: Load) -> None:
    """Deduplicate and append new raw grid rows, up to the publication cutoff."""
    published_range = (START_TIME, load.now - PUBLICATION_DELAY)
    if arrivals := load.arrivals(
        RAW_GRID, "weather_grid", "valid_time", limits=published_range
    ):
        new_df = deduplicate_grid(arrivals.unseen)
        if (
            affected_snapshot := load.stored.touched_by(RAW_GRID, arrivals.unseen)
        ).parts(RAW_GRID):
            new_df = unseen(new_df, affected_snapshot.read(RAW_GRID), RAW_GRID.key)
        load.append(RAW_GRID, new_df)


def _compute_changed_hours(load: Load, table: Table) -> DataFrame | None:
    """Compute hourly weather for all locations over the time range affected by new rows, or return None if there are none."""

    def clean_grid(grid: DataFrame) -> DataFrame:
        return (
            round_coordinates(grid)
            .select(*GRID_KEY, *VARIABLES)
            .dropna(subset=VARIABLES)
        )

    if not (arrivals := load.arrivals(table, "weather_grid", "valid_time")):
        return None
    hourly_df = deduplicate_grid(clean_grid(arrivals.covered))
    new_df = clean_grid(arrivals.unseen)
    time_range = UNBOUNDED_RANGE
    if not arrivals.is_first_load:
        min_time, max_time = new_df.select(
            F.min("valid_time"), F.max("valid_time")
        ).first()
        if min_time is None:
            return None
        time_range = get_affected_time_range(
            hourly_df,
            new_df,
            (min_time, max_time + datetime.resolution),
            arrivals.loaded,
        )
    return select_hourly_measures(
        with_wind_and_radiation(hourly_df, time_range, arrivals.loaded)
    )


def load_hourly_grid(load: Load) -> None:
    """Incrementally update the hourly weather per location, including late-arriving data."""
    if (hourly_df := _compute_changed_hours(load, HOURLY_GRID)) is not None:
        refresh(load, HOURLY_GRID, hourly_df)


def load_region_means(load: Load) -> None:
    """Update the hourly means across each region's locations, at all NUTS levels."""
    if (hourly_df := _compute_changed_hours(load, REGION_MEANS)) is None:
        return
    regional_df = hourly_df.join(
        region_map(load, hourly_df), LOCATION_COLUMNS
    ).withColumn("nuts_id", F.explode("nuts_ids"))
    means_df = regional_df.groupBy(*REGION_MEANS.key).agg(
        F.count("*").alias("n_places"),
        *(F.avg(name).alias(name) for name in (*LOCATION_COLUMNS, *HOURLY_MEASURES)),
    )
    refresh(load, REGION_MEANS, means_df)


def load_first_region_means(load: Load) -> None:
    """Update the hourly regional means, assigning each location to its first region and averaging variables independently."""
    if not (
        arrivals := load.arrivals(FIRST_REGION_MEANS, "weather_grid", "valid_time")
    ):
        return
    grid_df = round_coordinates(arrivals.whole_days())
    region_map_df = region_map(load, grid_df).filter(F.size("nuts_ids") > 0)
    means_df = (
        deduplicate_grid(grid_df)
        .join(region_map_df, LOCATION_COLUMNS)
        .groupBy(*FIRST_REGION_MEANS.key)
        .agg(
            F.substring("nuts", 1, 2).alias("country"),
            *(F.avg(variable).alias(name) for variable, name in MEASURE_NAMES.items()),
        )
    )
    refresh(load, FIRST_REGION_MEANS, means_df)


def load_place_postcodes(load: Load) -> None:
    """Map new grid locations to postcode areas or seas. New geometries trigger a full rebuild of the mapping."""
    grid_arrivals = load.arrivals(GRID_POSTCODES, "weather_grid", None)
    has_new_geometries = bool(load.arrivals(GRID_POSTCODES, "area_shapes", None))
    if not grid_arrivals and not has_new_geometries:
        return
    existing_dfs = (
        [load.stored.read(GRID_POSTCODES).select(*LOCATION_COLUMNS)]
        if GRID_POSTCODES in load.stored
        else []
    )
    incoming_dfs = (
        [round_coordinates(grid_arrivals.unseen).select(*LOCATION_COLUMNS).distinct()]
        if grid_arrivals
        else []
    )
    locations_df = (
        union_with_schema_merge(existing_dfs + incoming_dfs).distinct()
        if has_new_geometries
        else unseen(*incoming_dfs, *existing_dfs, LOCATION_COLUMNS)
    )
    geometries_df = read_geometries(
        load.landing, F.col("layer").isin(POSTCODE_LAYERS)
    ).withColumns(
        {
            "plz5": F.coalesce(lookup("layer", SEA_CODES), "area_code"),
            "precedence": F.array_position(F.lit(POSTCODE_LAYERS), F.col("layer")),
        }
    )
    postcode_areas_df = geometries_df.filter("plz5 is not null")
    postcode_map_df = with_first_shape(
        locations_df, postcode_areas_df, "plz5", ["precedence", "shape_id"], NO_POSTCODE
    )
    write = load.replace if has_new_geometries else load.append
    write(GRID_POSTCODES, postcode_map_df.withColumn("plz3", F.substring("plz5", 1, 3)))


def weather_grid_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return hourly temperature, radiation, wind and precipitation per location."""
    return load_into(spark, landing_dir, target, load_hourly_grid).read(HOURLY_GRID)


def weather_region_means(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return hourly weather means for every country, state and district."""
    return load_into(spark, landing_dir, target, load_region_means).read(REGION_MEANS)


def weather_first_region_means(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return hourly regional means of the raw variables, counting each location only in its first region."""
    return load_into(spark, landing_dir, target, load_first_region_means).read(
        FIRST_REGION_MEANS
    )


def grid_postcode_map(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the five-digit and three-digit postcode area of every weather grid location."""
    return load_into(spark, landing_dir, target, load_place_postcodes).read(
        GRID_POSTCODES
    )

"""Stream weather data, removing duplicates caused by overlapping downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattlake.datasets.weather import (
    LOCATION_COLUMNS,
    GRID_KEY,
    VARIABLES,
    deduplicate_grid,
)
from wattlake.operators.keys import unseen
from wattlake.session import new_scratch_path
from wattlake.sources.landing import Landing
from wattlake.streaming.sink import create_dataset_writer, run_available_now
from wattlake.warehouse.store import Dataset, Table, Transaction

LIVE_GRID = Table(
    "live_grid", time="valid_time", key=GRID_KEY, lookup=tuple(LOCATION_COLUMNS)
)


def _append_deduplicated(transaction: Transaction, batch: DataFrame) -> None:
    new_rows = deduplicate_grid(batch)
    if transaction.stored.parts(LIVE_GRID):
        new_rows = transaction.shared(new_rows)
        new_rows = unseen(
            new_rows,
            transaction.stored.touched_by(LIVE_GRID, new_rows).read(LIVE_GRID),
            LIVE_GRID.key,
        )
    transaction.append(LIVE_GRID, new_rows)


def append_unique(grid: DataFrame, path: str) -> DataStreamWriter:
    """Append only the first row received for each timestamp and location.

    A watermark would drop late rows, and state would grow unbounded without one. Instead, each
    batch is deduplicated against the target table, reading only the affected daily partitions.
    """
    return create_dataset_writer(
        grid.select(*GRID_KEY, *VARIABLES), path, LIVE_GRID.name, _append_deduplicated
    )


def stream_weather_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream all landed weather data and return one row per timestamp and location."""
    path = new_scratch_path(spark, "dataset")
    run_available_now(
        append_unique(Landing(spark, landing_dir).stream("weather_grid"), path)
    )
    return Dataset.open(spark, path).read(LIVE_GRID)

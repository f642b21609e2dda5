"""Store metrics across incremental updates with widening time ranges and re-downloaded files."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets import exchange, gas, market, power, weather
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import get_effective_downloads
from wattlake.plans.update import POWER_SERIES, update
from wattlake.session import new_scratch_path, create_literal_df
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Dataset, Table, list_datasets
from wattlake.warehouse.wide import read_cells

UPDATE_RANGES = (
    (datetime(2024, 3, 31, 12), datetime(2024, 4, 1)),
    (datetime(2022, 1, 1), datetime(2024, 4, 1)),
    (datetime(2022, 1, 1), datetime(2024, 5, 1)),
    (datetime(2022, 1, 1), datetime(2024, 5, 1)),
)
POWER_TABLES = (
    power.NET_GENERATION,
    power.AREA_SERIES,
    power.BORDER_FLOWS,
    power.PLANT_GENERATION,
    power.OTHER_CELLS,
)
FETCH_CUTOFFS = (datetime(2024, 5, 1, 12), datetime(2024, 5, 2, 6), None, None)


def _read_power_values(dataset: Dataset) -> DataFrame:
    """Read the timestamp and value of every cell in the power tables, negating consumption."""

    def select_signed_values(df: DataFrame, value_col: str, label: Column) -> DataFrame:
        sign = F.when(label.contains("Actual Consumption"), -1).otherwise(1)
        return df.select("ts", (sign * F.col(value_col)).alias("value"))

    return union_with_schema_merge(
        [
            dataset.read(power.NET_GENERATION).selectExpr("ts", "net_mw as value"),
            select_signed_values(
                read_cells(dataset, power.AREA_SERIES), "value", F.col("label")
            ),
            select_signed_values(
                dataset.read(power.BORDER_FLOWS), "flow_mw", F.col("to_area")
            ),
            select_signed_values(
                dataset.read(power.PLANT_GENERATION),
                "value",
                F.concat_ws(",", "plant_name", "plant_type"),
            ),
            select_signed_values(
                dataset.read(power.OTHER_CELLS), "cell_value", F.col("column_label")
            ),
        ]
    )


def _views_by_runs(
    snapshots: Sequence[Dataset], tables: Sequence[Table]
) -> Iterator[tuple[list[int], Dataset]]:
    """Group table parts by the runs whose snapshots contain them and yield disjoint (run numbers, view) pairs."""
    runs_by_part = defaultdict(list)
    parts_by_runs = defaultdict(set)
    for run_no, snapshot in enumerate(snapshots, 1):
        for table in tables:
            for part in snapshot.parts(table):
                runs_by_part[part].append(run_no)
    for part, runs in runs_by_part.items():
        parts_by_runs[tuple(runs)].add(part)
    for runs, parts in parts_by_runs.items():
        yield list(runs), snapshots[runs[0] - 1].only(parts.__contains__)


def warehouse_range_update(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report time coverage and value sums for gas, power and weather over four widening updates of a new store."""
    landing = Landing(spark, landing_dir)
    store = new_scratch_path(spark, "store")
    catalog = Catalog.scratch(spark)
    jobs = {
        "gas": [gas.load_readings],
        "power": POWER_SERIES,
        "weather": [weather.load_hourly_grid],
    }
    readers = {
        "gas": (
            [gas.READINGS],
            lambda view: view.read(gas.READINGS).select("periodfrom", "flow_value"),
        ),
        "power": (POWER_TABLES, _read_power_values),
        "weather": (
            [weather.HOURLY_GRID],
            lambda view: view.read(weather.HOURLY_GRID).select("valid_time", "ghi"),
        ),
    }
    snapshots = []
    for begin, end in UPDATE_RANGES:
        update(landing, store, catalog=catalog, datasets=jobs, begin=begin, end=end)
        snapshots.append(list_datasets(spark, store))

    # A placeholder row with a null timestamp keeps a dataset in the results for runs where it is empty.
    all_runs = list(range(1, len(UPDATE_RANGES) + 1))
    schema = "dataset string, runs array<int>, time timestamp_ntz, value double"
    dfs = [
        create_literal_df(
            spark, [(name, all_runs, None, 0.0) for name in readers], schema
        )
    ]
    for name, (tables, read) in readers.items():
        for runs, view in _views_by_runs(
            [snapshot[name] for snapshot in snapshots], tables
        ):
            dfs.append(
                read(view)
                .toDF("time", "value")
                .withColumns({"dataset": F.lit(name), "runs": F.lit(runs)})
            )
    totals_df = (
        union_with_schema_merge(dfs)
        .groupBy("dataset", "runs", "time")
        .agg(F.sum("value").alias("value"))
    )
    return (
        totals_df.withColumn("run_no", F.explode("runs"))
        .groupBy("run_no", "dataset")
        .agg(
            F.count_distinct("time").alias("n_times"),
            F.min("time").alias("first_ts"),
            F.max("time").alias("last_ts"),
            F.sum("value").alias("value_sum"),
        )
    )


def download_ledger_sync(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report new, replaced and failed files and row totals for two feeds over four updates with advancing cutoffs."""
    store = new_scratch_path(spark, "store")
    catalog = Catalog.scratch(spark)
    jobs = {
        "market_data": [market.load_market_data],
        "exchange_trade": [exchange.load_trades],
    }
    measures = {
        "market_data": (market.SERIES, "value"),
        "exchange_trade": (exchange.TRADES, "price_eur"),
    }
    previous_versions = dict.fromkeys(jobs, 0)
    metric_dfs = []
    for run_no, fetched_before in enumerate(FETCH_CUTOFFS, 1):
        update(
            Landing(spark, landing_dir, fetched_before),
            store,
            catalog=catalog,
            datasets=jobs,
        )
        for feed, dataset in list_datasets(spark, store).items():
            in_current_run, (table, value_col) = (
                F.col("version") > previous_versions[feed],
                measures[feed],
            )
            key_cols = F.lit(run_no).alias("run_no"), F.lit(feed).alias("feed")
            file_counts_df = get_effective_downloads(dataset).agg(
                *key_cols,
                F.count_if(in_current_run & ~F.col("replaces")).alias("n_new"),
                F.count_if(in_current_run & F.col("replaces")).alias("n_replaced"),
                F.count_if("failed").alias("n_failed"),
            )
            totals_df = dataset.read(table).agg(
                *key_cols,
                F.count("*").alias("rows_total"),
                F.sum(value_col).alias("value_sum"),
            )
            metric_dfs += [file_counts_df, totals_df]
            previous_versions[feed] = dataset.version
    metrics_df = union_with_schema_merge(metric_dfs).fillna(0)
    return metrics_df.groupBy("run_no", "feed").agg(
        *(F.sum(name).alias(name) for name in metrics_df.columns[2:])
    )

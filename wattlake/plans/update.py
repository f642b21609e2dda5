"""Entry point for incremental dataset updates."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets import (
    areas,
    auctions,
    buildings,
    commodities,
    exchange,
    frequency,
    gas,
    households,
    industry,
    market,
    power,
    regions,
    registers,
    renewables,
    reserve,
    statistics,
    system_balance,
    tariffs,
    weather,
    weather_files,
)
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.plans.ledgers import LEDGERS
from wattlake.plans.loading import REJECTED, Job, run
from wattlake.session import run_in_parallel, new_scratch_path, create_literal_df
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Dataset

POWER_SERIES = (
    power.load_net_generation,
    power.load_area_series,
    power.load_border_flows,
    power.load_plant_generation,
    power.load_other_cells,
)
DATASETS: dict[str, Sequence[Job]] = {
    "appliances": [households.load_appliances],
    "auctions": [auctions.load_auctions],
    "building_meters": [buildings.load_meters, buildings.load_buildings],
    "building_typology": [buildings.load_typology],
    "capacity_factors": [renewables.load_capacity_factors],
    "charging": [
        registers.load_chargers,
        registers.load_charger_sheets,
        tariffs.load_stations,
    ],
    "commodities": [
        commodities.load_oil,
        commodities.load_gas,
        commodities.load_coal,
        commodities.load_carbon,
    ],
    "exchange": [exchange.load_reports, exchange.load_trades],
    "frequency": [frequency.load_frequency],
    "gas": [gas.load_readings, gas.load_network_lists],
    "gas_revisions": [gas.load_revisions],
    "gas_storage": [gas.load_storage],
    "grid_fees": [tariffs.load_grid_fees],
    "heat_density": [buildings.load_heat_density, buildings.load_footprints],
    "heat_prices": [tariffs.load_heat_prices],
    "households": [households.load_consumption],
    "industry": [industry.load_industry],
    "market": [market.load_market_data],
    "national_statistics": [
        statistics.load_heat_profiles,
        renewables.load_national_capacity,
    ],
    "plants": [power.load_plants],
    "postcodes": [regions.load_postcodes],
    "power": [*POWER_SERIES, power.load_unit_capacities, areas.load_lookups],
    "regions": [regions.load_regions],
    "reserve": [
        reserve.load_demands,
        reserve.load_fcr_results,
        reserve.load_frr_results,
        reserve.load_bids,
    ],
    "reserve_sheets": [reserve.load_sheets],
    "sector_balances": [statistics.load_sector_balances],
    "solar_feedin": [renewables.load_solar_feedin],
    "synthetic_profiles": [households.load_synthetic_profiles],
    "system_balance": [system_balance.load_balances],
    "turbines": [renewables.load_power_curves],
    "unit_register": [registers.load_units],
    "weather": [weather.load_raw_grid],
    "weather_grib": [weather_files.load_region_weather],
    "weather_hourly": [
        weather.load_hourly_grid,
        weather.load_region_means,
        weather.load_first_region_means,
        weather.load_place_postcodes,
    ],
}


class UnknownDataset(ValueError):
    """Raised when an update requests a dataset that is not registered."""


def _row_counts(name: str, before: Dataset, after: Dataset) -> DataFrame:
    """Count written and total rows per table. Only the file footers are read."""
    count_dfs = [
        create_literal_df(
            after.spark, [(0, 0)], "rows_written bigint, rows_total bigint"
        )
    ]
    for view, metric in ((after.since(before), "rows_written"), (after, "rows_total")):
        tables = [
            table
            for table in view.tables.values()
            if table not in (REJECTED, *LEDGERS) and view.parts(table)
        ]
        count_dfs += [
            view.read(table).agg(F.count("*").alias(metric)) for table in tables
        ]
    return union_with_schema_merge(count_dfs).withColumn("dataset", F.lit(name))


def update(
    landing: Landing,
    store: str,
    names: Sequence[str] = (),
    now: datetime | None = None,
    recreate: bool = False,
    catalog: Catalog | None = None,
    datasets: Mapping[str, Sequence[Job]] = DATASETS,
    begin: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Update the named datasets (all by default) and return written and total row counts for each.

    Each dataset is a directory under ``store`` and a namespace in the catalog. What is loaded depends
    only on its stored tables and ledgers: one-time loads run only if their table is empty or
    ``recreate`` is set, and incremental loads ingest data that has landed or changed since their last run.

    The gas, power and weather series are limited to ``begin <= time < end``. A later
    update with a wider range extends them in both directions.
    """
    if unknown := sorted(set(names) - set(datasets)):
        raise UnknownDataset(
            f"Unknown datasets: {', '.join(unknown)}. Choose from: {', '.join(datasets)}."
        )
    spark = landing.spark
    catalog = catalog or Catalog(spark)
    time_range = (begin or datetime.min, end or datetime.max)

    def update_dataset(name: str) -> DataFrame:
        before = Dataset.open(spark, f"{store}/{name}")
        after = run(
            landing,
            before,
            *datasets[name],
            now=now,
            recreate=recreate,
            times=time_range,
        )
        catalog.publish(name, after)
        return _row_counts(name, before, after)

    counts_df = union_with_schema_merge(
        run_in_parallel(spark, update_dataset, dict.fromkeys(names or datasets))
    )
    return counts_df.groupBy("dataset").agg(
        *(F.sum(name).alias(name) for name in ("rows_written", "rows_total"))
    )


def update_selected_datasets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run four updates on a new store with three datasets: a subset, all, a rerun and a forced reload."""
    landing = Landing(spark, landing_dir)
    store = new_scratch_path(spark, "store")
    catalog = Catalog.scratch(spark)
    datasets = {name: DATASETS[name] for name in ("regions", "households", "weather")}
    runs = [
        (["regions", "weather"], datetime(2024, 4, 3), False),
        ([], datetime(2024, 5, 1), False),
        ([], datetime(2024, 5, 1), False),
        (["households"], datetime(2024, 5, 1), True),
    ]
    return union_with_schema_merge(
        update(landing, store, names, now, recreate, catalog, datasets).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, (names, now, recreate) in enumerate(runs, 1)
    )

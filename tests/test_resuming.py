"""Incremental loads: loading data in batches produces the same result as a full load."""

import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_landing import (
    ERROR_PAGE,
    area_shapes,
    edge_case_tables,
    gas_row,
    grib_hour,
    lines,
    meter_response,
    power_row,
    register_shard,
    weather_row,
)
from tests.support import assert_same_rows, at, collect_rows, write_landing, make_zip
from wattlake.datasets import (
    auctions,
    buildings,
    commodities,
    exchange,
    gas,
    market,
    power,
    registers,
    renewables,
    reserve,
    system_balance,
    weather,
    weather_files,
)
from wattlake.plans import backfill
from wattlake.plans.ledgers import LEDGERS
from wattlake.plans.loading import REJECTED, run
from wattlake.plans.update import update
from wattlake.session import run_in_parallel
from wattlake.sources.landing import Landing
from wattlake.warehouse import store
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Dataset, list_datasets

INCREMENTAL_JOBS = [
    auctions.load_auctions,
    buildings.load_meters,
    commodities.load_carbon,
    commodities.load_coal,
    commodities.load_gas,
    exchange.load_reports,
    exchange.load_trades,
    gas.load_readings,
    gas.load_storage,
    market.load_market_data,
    power.load_area_series,
    power.load_border_flows,
    power.load_net_generation,
    power.load_other_cells,
    power.load_plant_generation,
    power.load_unit_capacities,
    registers.load_units,
    renewables.load_solar_feedin,
    reserve.load_bids,
    reserve.load_demands,
    system_balance.load_balances,
    weather.load_first_region_means,
    weather.load_hourly_grid,
    weather.load_raw_grid,
    weather.load_region_means,
    weather_files.load_region_weather,
]
REFETCHED_FEEDS = (
    "market_data",
    "exchange_report",
    "exchange_trade",
    "reserve_bid",
    "reserve_demand",
)


def make_daily_batch(day, *names):
    """Build landing tables for one day in January for the given areas, buildings, units and products."""
    iso_date = f"2024-01-{day:02}"
    german_date = f"{day:02}.01.2024"
    noon = f"2024-01-{day:02} 12:00"
    prices = json.dumps(
        [
            {"date": f"2024-01-{d:02}T00:00:00Z", "price": d}
            for d in range(2, day + 1, 2)
        ]
    )
    storage_json = json.dumps(
        {
            "data": [
                {"name": "EU", "children": [{"name": "DE", "gasDayStart": iso_date}]}
            ]
        }
    )
    market_csv = lines(
        "Datum von;Datum bis;Wind", f"{german_date} 00:00;{german_date} 01:00;1"
    )
    tables = {
        name: []
        for name in (
            "auctions",
            "auction_bids",
            "gas_flows",
            "text_files",
            "binary_files",
        )
    }
    tables["api_responses"] = [
        ("carbon_price", "a", prices),
        ("gas_price", "a", prices),
    ]
    tables["power_series"] = [power_row("crossborder_flows", "DE", "FR", noon, 1.0)]
    tables["weather_grid"] = [
        weather_row(noon, 50.1, lon, day * 10.0) for lon in {8.3, 8 + day / 10}
    ]
    for name in names:
        tables["auctions"].append(
            (f"{name}{day}", name, "Daily", iso_date, 1.0, 1.0, 1.0)
        )
        tables["auction_bids"].append((f"{name}{day}", "1", 1, 1.0, 1, 1, 1))
        tables["gas_flows"].append(gas_row(noon, 1.0, "2024-02-01", operator=name))
        tables["power_series"] += [
            power_row("generation", name, f"Type {day}", noon, 1.0),
            power_row("load", name, f"Series {day}", noon, 1.0),
            power_row("per_plant", name, f"('Plant {day}', 'Gas')", noon, 1.0),
        ]
        tables["text_files"] += [
            ("market_data", f"generation/{name}/{day}.csv", market_csv),
            (
                "system_balance",
                f"rz_saldo/{name}{day}.csv",
                lines("von;bis;MW", *[f"{noon} UTC;{noon} UTC;1"] * 2),
            ),
        ]
        feedin_csv = lines("", "", "", "", "Zeit,A,B", f"{german_date} 12:00,1,2")
        tables["binary_files"].append(
            ("solar_feedin", f"{name}/{iso_date}.csv", feedin_csv.encode())
        )
        tables["api_responses"] += [
            (
                "building_meter",
                f"{name}/strom/{iso_date}",
                json.dumps(meter_response([(day, 1)], [(day, 2)])),
            ),
            ("gas_storage", f"storage/{name}/{iso_date}", storage_json),
        ]
    return tables


def initial_versions():
    """Return the rows and files that :func:`corrections` later revises, completes, replaces or withdraws."""
    saturday, may = (
        {"date": f"2024-{day}T00:00:00Z", "price": 1, "pscmi1_pln_per_t": 1}
        for day in ("01-06", "05-01")
    )
    return {
        "gas_flows": [
            gas_row("2024-01-01 06:00", 1.0, "2024-02-01"),
            gas_row("2024-01-02 06:00", 1.0, "2024-02-01"),
        ],
        "power_series": [
            power_row(dataset, "DE", label, time, 1.0)
            for dataset, label in (
                ("generation", "Solar"),
                ("load", "Solar"),
                ("crossborder_flows", "A"),
                ("new", "x"),
            )
            for time in ("2023-12-31 12:00", "2024-01-02 12:00")
        ],
        "weather_grid": [
            weather_row(f"2023-12-{day} 12:00", 50.2, 8.2, float(day))
            for day in (10, 20)
        ],
        "market_rates": [("PLNEUR", date(2024, 1, 4), 0.2)],
        "api_responses": [
            (
                "gas_price",
                "b",
                json.dumps([{**saturday, "date": "2024-01-04T00:00:00Z"}, saturday]),
            ),
            ("gas_price", "withdrawn", json.dumps([saturday])),
            (
                "coal_price",
                "b",
                json.dumps([{**may, "date": "2024-01-01T00:00:00Z"}, may]),
            ),
        ],
        "text_files": [
            (feed, f"{path}.{scenario}", text)
            for feed, path, text in edge_case_tables()["text_files"]
            for scenario in ("kept", "changed", "longer", "failed")
            if feed in REFETCHED_FEEDS
        ],
        "binary_files": [
            ("unit_register", name, make_zip({"A.xml": register_shard({"Id": name})}))
            for name in "12"
        ],
        "grib_files": [
            ("grib_bundle", "covered", grib_hour(7, 1)),
            ("grib_bundle", "failed", grib_hour(7, 2) + grib_hour(31, 2)),
            (
                "grib_bundle",
                "kept",
                grib_hour(130, 5) + grib_hour(131, 6) + grib_hour(200, 7),
            ),
        ],
        "unit_capacities": [
            row
            for row in edge_case_tables()["unit_capacities"]
            if row[-1] == at("2024-05-01")
        ],
    }


def corrections():
    refetch_transforms = {
        "changed": lambda text: text.replace("5", "6"),
        "longer": lambda text: "\n".join([text, *text.splitlines()[-1:]]),
        "failed": lambda text: ERROR_PAGE,
    }
    prices = [{"date": f"2024-01-0{day}T00:00:00Z", "price": 1} for day in (4, 6, 8)]
    return {
        "gas_flows": [
            gas_row("2024-01-01 06:00", 9.0, "2024-02-02"),
            gas_row("2024-01-02 06:00", 8.0, "2024-01-15"),
        ],
        "power_series": [
            power_row(dataset, area, label, "2023-12-31 12:00", 2.0, "2024-05-02")
            for dataset in ("generation", "load", "crossborder_flows", "new")
            for area, label in (
                ("DE", "Solar"),
                ("DE", "Wind Onshore"),
                ("FR", "Solar"),
            )
        ],
        "weather_grid": [
            weather_row(f"2023-12-{day} 12:00", lat, 8.2, 13.0)
            for day, lat in ((15, 50.2), (10, 50.3))
        ],
        "market_rates": [
            ("PLNEUR", date(2024, 1, 8), 0.3),
            ("PLNEUR", date(2024, 5, 2), 0.4),
        ],
        "api_responses": [
            ("gas_price", "b", json.dumps(prices)),
            ("gas_price", "withdrawn", ""),
        ],
        "text_files": [
            (feed, path, refetch_transforms[scenario](text))
            for feed, path, text in initial_versions()["text_files"]
            if (scenario := path.rpartition(".")[2]) in refetch_transforms
        ],
        "binary_files": [
            (
                "unit_register",
                "2",
                make_zip({"A.xml": register_shard({"Id": "1", "Ort": "Bonn"})}),
            )
        ],
        "grib_files": [
            ("grib_bundle", "failed", b""),
            ("grib_series", "late", grib_hour(6, 0)),
        ],
        "unit_capacities": [
            row
            for row in edge_case_tables()["unit_capacities"]
            if row[-1] > at("2024-05-01")
        ],
    }


@pytest.fixture(scope="module")
def stepwise_and_at_once(spark, tmp_path_factory):
    folder = write_landing(
        tmp_path_factory.mktemp("landing"),
        area_shapes=area_shapes(),
        **initial_versions(),
    )
    landing = Landing(spark, write_landing(folder, **make_daily_batch(2, "A")))
    baselines = run_in_parallel(
        spark, lambda job: run(landing, Dataset.scratch(spark), job), INCREMENTAL_JOBS
    )
    # The second delivery repeats the first, adds late-arriving data for that day, and adds a new day.
    # Bids have no key to deduplicate on, so a repeat would count as a new bid; write only the late-arriving bids.
    write_landing(
        folder,
        **make_daily_batch(2, "A", "B")
        | {"auction_bids": make_daily_batch(2, "B")["auction_bids"]},
    )
    write_landing(folder, **make_daily_batch(4, "A", "B"))
    write_landing(folder, **corrections())

    def run_incremental_and_full(job):
        return run(landing, baselines[INCREMENTAL_JOBS.index(job)], job), run(
            landing, Dataset.scratch(spark), job
        )

    return dict(
        zip(
            INCREMENTAL_JOBS,
            run_in_parallel(spark, run_incremental_and_full, INCREMENTAL_JOBS),
        )
    )


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_incremental_load_matches_full_load(stepwise_and_at_once, job):
    incremental, full = stepwise_and_at_once[job]
    for table in set(full.tables.values()) - set(LEDGERS):
        expected = collect_rows(full.read(table))
        actual = collect_rows(
            incremental.read(table).select(
                *(f"`{name}`" for name in full.read(table).columns)
            )
        )
        if table == REJECTED:
            # The incremental load also retains rejections from earlier versions of a file.
            assert len(set(actual)) == len(actual) and set(actual) >= set(expected)
        else:
            assert expected
            assert_same_rows(actual, expected)


def test_withdrawn_files_are_reported(stepwise_and_at_once):
    incremental, _ = stepwise_and_at_once[market.load_market_data]
    paths = {
        row.source
        for row in incremental.read(REJECTED)
        .filter("reason = 'rows withdrawn'")
        .collect()
    }
    failed = {
        path
        for feed, path, text in corrections()["text_files"]
        if (feed, text) == ("market_data", ERROR_PAGE)
    }
    assert (
        failed and failed <= paths and not any(path.endswith("kept") for path in paths)
    )


def test_incremental_load_skips_old_partitions_and_rerun_is_noop(
    spark, tmp_path, monkeypatch
):
    jobs = [
        buildings.load_meters,
        gas.load_readings,
        gas.load_revisions,
        market.load_market_data,
        registers.load_units,
        renewables.load_solar_feedin,
        weather.load_hourly_grid,
    ]
    write_landing(tmp_path, binary_files=initial_versions()["binary_files"])
    landing = Landing(spark, write_landing(tmp_path, **make_daily_batch(2, "A")))

    def run_all_jobs(datasets):
        return run_in_parallel(
            spark, lambda pair: run(landing, *pair), zip(datasets, jobs)
        )

    first_loads = run_all_jobs(Dataset.scratch(spark) for _ in jobs)
    write_landing(tmp_path, **make_daily_batch(4, "A"))
    scanned_dfs, original_scan = [], Dataset.scan
    monkeypatch.setattr(
        Dataset,
        "scan",
        lambda *args: scanned_dfs.append(df := original_scan(*args)) or df,
    )
    second_loads = run_all_jobs(first_loads)
    input_files = [path for df in scanned_dfs for path in df.inputFiles()]
    old_tables = {
        re.search(r"stored_table=(\w+)", path)[1]
        for path in input_files
        if "load_id=v00000001" in path
    }
    assert old_tables == {table.name for table in (*LEDGERS, REJECTED)}
    assert [
        job for job, old, new in zip(jobs, first_loads, second_loads) if old == new
    ] == [registers.load_units]
    assert run_all_jobs(second_loads) == second_loads


def test_gas_readings_accept_late_data_and_new_columns(spark, tmp_path):
    initial_rows = [
        gas_row("2024-01-05 12:00", 1.0, "2024-02-01"),
        gas_row("2024-01-02 12:00", 2.0, "2024-02-01", "Allocation"),
    ]
    landing = Landing(spark, write_landing(tmp_path / "first", gas_flows=initial_rows))
    dataset = run(landing, Dataset.scratch(spark), gas.load_readings)
    late_rows = [
        gas_row("2024-01-03 12:00", 3.0, "2024-02-02"),
        gas_row("2024-01-03 12:00", 4.0, "2024-02-02", "Allocation"),
        gas_row("2024-01-05 06:00", 5.0, "2024-02-02"),
    ]
    late_df = Landing(
        spark, write_landing(tmp_path / "later", gas_flows=late_rows)
    ).table("gas_flows")
    late_df.withColumn("unit", F.lit("kWh")).write.mode("append").parquet(
        landing.location("gas_flows")
    )
    stored_df = (
        run(landing, dataset, gas.load_readings)
        .read(gas.READINGS)
        .select("flow_value", "unit")
    )
    assert_same_rows(
        collect_rows(stored_df),
        [(1, None), (2, None), (3, "kWh"), (4, "kWh"), (5, "kWh")],
    )


def test_solar_unit_with_late_data_is_reported(spark, tmp_path):
    dataset = Dataset.scratch(spark)
    for day, units in ((4, "AB"), (2, "BC")):
        landing = Landing(
            spark, write_landing(tmp_path, **make_daily_batch(day, *units))
        )
        dataset = run(landing, dataset, renewables.load_solar_feedin)
    assert collect_rows(dataset.read(REJECTED).select("source", "reason")) == [
        ("B", "rows came too late")
    ]


def test_late_auctions_bids_and_balances_are_reported_once(spark, tmp_path):
    def run_auction_and_balance_jobs(dataset):
        return run(
            Landing(spark, str(tmp_path)),
            dataset,
            auctions.load_auctions,
            system_balance.load_balances,
        )

    for day in (1, 2, 4):
        write_landing(tmp_path, **make_daily_batch(day, "A"))
    first = run_auction_and_balance_jobs(Dataset.scratch(spark))
    corrected = [
        (feed, path, text.replace("UTC;1", "UTC;7"))
        for feed, path, text in make_daily_batch(2, "A")["text_files"]
    ]
    write_landing(tmp_path, **make_daily_batch(3, "A"))
    write_landing(
        tmp_path,
        auction_bids=make_daily_batch(2, "A")["auction_bids"],
        text_files=corrected,
    )
    second = run_auction_and_balance_jobs(first)
    late_df = (
        second.read(REJECTED)
        .filter("reason = 'rows came too late'")
        .select("feed", "source")
    )
    balance_files = [("balances", f"rz_saldo/A{day}.csv") for day in (2, 3)]
    assert_same_rows(
        collect_rows(late_df),
        [("auctions", "A3"), ("bids", "A2"), ("bids", "A3"), *balance_files],
    )
    assert run_auction_and_balance_jobs(second) == second


def test_postcode_mapping_appends_new_grid_points_and_tracks_boundary_changes(
    spark, tmp_path
):
    def run_postcode_job(dataset, **tables):
        return run(
            Landing(spark, write_landing(tmp_path, **tables)),
            dataset,
            weather.load_place_postcodes,
        )

    grid = edge_case_tables()["weather_grid"]
    first = run_postcode_job(Dataset.scratch(spark), weather_grid=grid)
    second = run_postcode_job(
        first, weather_grid=[*grid, weather_row("2024-01-01", 12.34, 5.67, 1.0)]
    )
    assert collect_rows(second.since(first).read(weather.GRID_POSTCODES)) == [
        (12.34, 5.67, "0", "0")
    ]
    remapped = run_postcode_job(second, area_shapes=area_shapes())
    full_load_rows = collect_rows(
        run_postcode_job(Dataset.scratch(spark)).read(weather.GRID_POSTCODES)
    )
    assert_same_rows(
        collect_rows(remapped.read(weather.GRID_POSTCODES)), full_load_rows
    )
    assert {row[2] for row in full_load_rows} > {"0"} and run_postcode_job(
        remapped
    ) == remapped


def test_stored_cell_is_retained_when_source_file_is_missing(spark, tmp_path):
    for label in ("Solar", "Wind Onshore"):
        folder = write_landing(
            tmp_path / label,
            power_series=[power_row("load", "DE", label, "2024-01-01", 1.0)],
        )
        cells_df = power.area_series_ingest(spark, folder, str(tmp_path / "power"))
    assert sorted(row.series for row in cells_df.collect()) == ["solar", "wind_onshore"]


def test_stored_grid_point_mapping_is_reused(spark, tmp_path):
    grid_point = 50.1, 8.3
    with_shapes = write_landing(tmp_path / "a", area_shapes=area_shapes())
    write_landing(
        with_shapes, weather_grid=[weather_row("2024-01-01", *grid_point, 1.0)]
    )
    without_shapes = write_landing(
        tmp_path / "b", weather_grid=[weather_row("2024-01-02", *grid_point, 1.0)]
    )
    dataset = Dataset.scratch(spark)
    for folder in (with_shapes, without_shapes):
        dataset = run(Landing(spark, folder), dataset, weather.load_first_region_means)
    assert [row.nuts for row in dataset.read(weather.FIRST_REGION_MEANS).collect()] == [
        "DE111"
    ] * 2


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs an action and interrupts it after its files are written, just before the commit."""

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    def run_interrupted(action):
        with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
            patcher.setattr(store.Folder, "create_text", raise_interrupt)
            action()

    return run_interrupted


def test_revision_merge_recovers_from_interruption_and_rewrites_only_changed_days(
    spark, tmp_path, stopped
):
    rows = [gas_row(f"2024-01-0{day}", 1.0, "2024-02-01") for day in (1, 2, 3)]
    landing = Landing(spark, write_landing(tmp_path / "landing", gas_flows=rows))

    def merge():
        return run(landing, Dataset.open(spark, tmp_path / "gas"), gas.load_revisions)

    first = merge()
    late_rows = [
        gas_row("2024-01-02", 2.0, "2024-02-02"),
        gas_row("2024-01-03", 9.0, "2024-01-15"),
    ]
    write_landing(tmp_path / "landing", gas_flows=late_rows)
    stopped(merge)
    second = merge()
    values_df = second.read(gas.REVISED_READINGS).select("flow_value", "previous_value")
    assert_same_rows(collect_rows(values_df), [(1, None), (2, 1), (1, None)])
    assert [
        part.period for part in second.since(first).parts(gas.REVISED_READINGS)
    ] == ["2024-01-02"]
    assert merge() == second


def test_resumed_backfill_loads_each_cell_exactly_once(spark, tmp_path, stopped):
    source_rows = [
        power_row("load", "DE", "x", f"2024-{month:02}-01", 1.0)
        for month in range(1, 7)
    ]
    cells_df = power.read_latest_cells(
        Landing(spark, write_landing(tmp_path / "landing", power_series=source_rows))
    )

    def extend(begin, end):
        dataset = Dataset.open(spark, tmp_path / "power")
        df = cells_df.withColumnRenamed("dataset", "table_name")
        return backfill.extend(dataset, backfill.POWER_CELLS, df, at(begin), at(end))

    extend("2024-03-01", "2024-04-01")
    stopped(lambda: extend("2024-01-01", "2024-06-01"))
    stored_df = (
        extend("2024-01-01", "2024-06-01").read(backfill.POWER_CELLS).orderBy("ts")
    )
    assert [row.direction for row in stored_df.collect()] == ["backfill"] * 2 + [
        "initial"
    ] + ["forward"] * 2


def test_update_backfills_series_and_recovers_from_interruption(
    spark, tmp_path, stopped
):
    months = [f"2024-{month:02}-01 12:00" for month in range(1, 6)]
    folder = write_landing(
        tmp_path / "landing",
        gas_flows=[gas_row(time, 1.0, "2024-06-01") for time in months],
        power_series=[
            power_row("generation", "DE", "Solar", time, 1.0) for time in months
        ],
        weather_grid=[
            weather_row(time, 50.1, 8.3, 10.0 * index)
            for index, time in enumerate(months)
        ],
    )
    jobs = {
        "gas": [gas.load_readings],
        "power": [power.load_net_generation],
        "weather": [weather.load_hourly_grid],
    }
    tables = {
        "gas": gas.READINGS,
        "power": power.NET_GENERATION,
        "weather": weather.HOURLY_GRID,
    }

    def extend(begin):
        bounds = {"begin": at(begin), "end": at("2024-05-01 12:00")}
        update(
            Landing(spark, folder),
            tmp_path / "store",
            catalog=Catalog.scratch(spark),
            datasets=jobs,
            **bounds,
        )
        return list_datasets(spark, tmp_path / "store")

    first = extend("2024-03-01")
    stopped(lambda: extend("2024-01-01"))
    second = extend("2024-01-01")
    for name, table in tables.items():
        assert_same_rows(
            collect_rows(second[name].read(table).select(table.time)),
            [(at(time),) for time in months[:4]],
        )
        written_months = sorted(
            part.period[5:7] for part in second[name].since(first[name]).parts(table)
        )
        assert written_months == (
            ["01", "02", "03"] if name == "weather" else ["01", "02"]
        )
    assert sorted(
        row.ghi for row in second["weather"].read(weather.HOURLY_GRID).collect()
    ) == [0, 10, 10, 10]

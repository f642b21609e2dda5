"""Tests for store updates: output tables, reporting and idempotency."""

from collections import Counter
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, at, collect_rows
from wattlake.analytics.coverage import stored_coverage
from wattlake.analytics.gas import (
    flow_and_allocation,
    selectable_operators,
    selectable_points,
)
from wattlake.datasets import gas, power, renewables
from wattlake.plans.loading import REJECTED
from wattlake.plans.update import DATASETS, update
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Dataset

NOW = at("2024-05-01")


@pytest.fixture(scope="module")
def store(spark, landing_dirs, tmp_path_factory):
    """Build a store with every dataset loaded once from the edge-case landing directory."""
    landing = Landing(spark, landing_dirs["awkward"])
    catalog = Catalog.scratch(spark)
    path = tmp_path_factory.mktemp("store")

    def update_all():
        return {
            name: counts
            for name, *counts in collect_rows(
                update(landing, path, now=NOW, catalog=catalog)
            )
        }

    return SimpleNamespace(
        first_report=update_all(),
        update_all=update_all,
        dataset=lambda name: Dataset.open(spark, path / name),
        table=lambda name: spark.table(catalog.prefix + name),
        catalog=catalog,
    )


def test_update_creates_namespace_for_every_dataset(store):
    assert store.catalog.datasets() == sorted(DATASETS)
    assert all(written == total for written, total in store.first_report.values())
    assert all(total for _, total in store.first_report.values())


def test_catalog_lists_every_table_with_its_time_column(store):
    catalog_entries = {
        (entry.dataset, entry.table.name, entry.table.time)
        for entry in store.catalog.tables()
    }
    datasets = {name: store.dataset(name) for name in DATASETS}
    assert catalog_entries == {
        (name, member, table.time)
        for name, dataset in datasets.items()
        for table in dataset.tables.values()
        for member in dataset.members(table)
    }


def test_every_spatial_dataset_has_coverage_hull_in_degrees(store):
    areas = {
        row.dataset: row.hull_area for row in stored_coverage(store.catalog).collect()
    }
    with_coordinates = {
        "building_meters",
        "charging",
        "heat_density",
        "plants",
        "postcodes",
        "regions",
        "unit_register",
    }
    with_region_codes = {
        "capacity_factors",
        "grid_fees",
        "national_statistics",
        "power",
        "reserve_sheets",
    }
    assert set(areas) == with_coordinates | with_region_codes | {
        "weather",
        "weather_grib",
        "weather_hourly",
    }
    assert 0 < areas["heat_density"] < 1 < areas["regions"]


def test_update_is_idempotent(store):
    before = {name: store.dataset(name) for name in DATASETS}
    rerun = store.update_all()
    assert {name: total for name, (_, total) in rerun.items()} == {
        n: t for n, (_, t) in store.first_report.items()
    }
    for name, snapshot in before.items():
        assert not store.dataset(name).since(snapshot).has_rows(REJECTED), name
    assert [
        rerun[name][0]
        for name in ("reserve", "market", "households", "commodities", "auctions")
    ] == [0] * 5


def test_unknown_dataset_fails_update_before_any_write(spark, landing_dirs, tmp_path):
    with pytest.raises(ValueError, match="Unknown datasets: wether"):
        update(Landing(spark, landing_dirs["awkward"]), tmp_path, ["regions", "wether"])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("dataset", "reasons"),
    [
        ("appliances", {"invalid time": 1}),
        ("auctions", {"unreadable date": 7, "bids without an auction": 2}),
        ("building_meters", {"empty series": 1, "unreadable document": 5}),
        ("exchange", {"tag without a data type comment": 1, "not intraday trades": 1}),
        ("frequency", {"unreadable archive": 2}),
        ("gas", {"unreadable document": 4}),
        ("grid_fees", {"district without a usable answer": 2}),
        ("heat_prices", {"failed download": 1, "page without a table": 1}),
        ("households", {"no time": 2}),
        ("market", {"no start time": 3}),
        ("reserve", {"failed download": 2, "malformed product": 6}),
        ("sector_balances", {"sheet without years": 1}),
        ("solar_feedin", {"empty day": 2}),
        ("weather_grib", {"failed download": 1, "unreadable file": 2}),
    ],
)
def test_rejected_input_is_reported_with_reason(store, dataset, reasons):
    assert (
        Counter(row.reason for row in store.table(f"{dataset}.rejected").collect())
        == reasons
    )


@pytest.mark.parametrize(
    ("table", "present", "absent"),
    [
        (
            "reserve.c",
            {"capacity_price_eur_mwh", "period_start"},
            {"energy_price_eur_mwh", "allocated_capacity_mw"},
        ),
        (
            "reserve_sheets.a",
            {"total_demand_mw", "delivery_date", "date_from"},
            {"country"},
        ),
        (
            "exchange.power_de_spot_pr",
            {"Product", "Price", "Strike", "Underlying"},
            {"Index"},
        ),
        ("power.day_ahead_prices", {"value", "period_start"}, {"actual_load"}),
        ("capacity_factors.capacity_wind_off", {"de", "period_start"}, {"at"}),
        ("sector_balances.power_gen_cap", {"year", "zone", "Heat"}, {"Gas"}),
        ("industry.master", {"id", "zip_code", "sector", "grid_level"}, set()),
        ("gas_storage.lng_location", {"parent", "sendout", "period_start"}, set()),
        ("unit_register.einheitensolar", {"DatumA", "LAND"}, {"EegMastrNummer"}),
        ("regions.regions", {"geometry"}, set()),
        ("building_typology.typology", {"method", "energy_cost_eur", "type_id"}, set()),
    ],
)
def test_tables_have_expected_columns(store, table, present, absent):
    columns = set(store.table(table).columns)
    assert (
        present <= columns and not absent & columns and not store.table(table).isEmpty()
    )


def test_unit_register_casts_timestamps_and_reports_key_violations(store):
    assert (
        dict(store.table("unit_register.einheitensolar").dtypes)["DatumA"]
        == "timestamp_ntz"
    )
    violations = store.table("unit_register.unit_key_problems").drop("load_id")
    assert_same_rows(
        collect_rows(violations),
        [("EinheitenSolar", "U1", 2), ("EinheitenSolar", None, 2), ("Other", None, 1)],
    )


def test_reprojected_footprints_preserve_ring_structure(store):
    ring_sizes = (
        "transform(geometry, polygon -> transform(polygon, ring -> size(ring)))"
    )
    metres_df, degrees_df = (
        store.table(f"heat_density.{name}")
        for name in ("heat_density", "footprints_in_degrees")
    )
    assert_same_rows(
        collect_rows(degrees_df.selectExpr(ring_sizes)),
        collect_rows(metres_df.dropna(subset="geometry").selectExpr(ring_sizes)),
    )


def test_lookup_tables_and_pivoted_views(store):
    assert {row.area for row in store.table("power.areas").collect()} == {
        "AT",
        "CH",
        "DE",
        "FR",
    }
    assert store.table("power.plant_names").count() == 2
    assert store.table("power.neighbours").filter("from_area = 'FR'").count() == 2
    assert (
        store.table("power.production_types")
        .filter("code = 'B16'")
        .first()
        .production_type
        == "solar"
    )
    flows = power.border_flows_wide(store.dataset("power"), ["CH"])
    assert flows.columns == ["ts", "ch-de", "fr-ch"]
    assert_same_rows(
        collect_rows(flows),
        [(at("2024-03-31 02:00"), 20.0, 20.0), (at("2024-03-31 12:00"), None, None)],
    )
    curves = renewables.power_curves_wide(store.dataset("turbines"), ["four", "one"])
    assert_same_rows(
        collect_rows(curves.filter("wind_speed in (3, 5)")), [(3, 27, 0), (5, 125, 7)]
    )
    assert (
        gas.interconnection_points(store.dataset("gas")).dropna().collect()
        == [("P", -1.5, 2.0)] * 2
    )


def test_operator_lookup(store):
    dataset = store.dataset("gas")
    operator = "DE-NET-00000000"
    assert sorted(collect_rows(selectable_operators(dataset))) == [
        (operator,),
        ("FR-1",),
        ("FR-2",),
    ]
    assert collect_rows(selectable_points(dataset, operator)) == [("P1", "North")]
    day_df = flow_and_allocation(dataset, operator, at("2024-03-25"), at("2024-03-26"))
    assert collect_rows(day_df) == [("P1", "entry", at("2024-03-25"), None, 6.0)]
    assert all("period_start=2024-03-25" in path for path in day_df.inputFiles())

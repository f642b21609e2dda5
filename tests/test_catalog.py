"""Tests for the catalog, registry, dataset copies, data requests and CLI."""

import csv
import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.awkward_landing import registry_updates
from tests.support import assert_same_rows, at, collect_rows
from wattlake.__main__ import main
from wattlake.plans.requests import BadRequest, answer, query_catalog
from wattlake.plans.sql import open_for_sql
from wattlake.plans.update import update
from wattlake.session import create_literal_df
from wattlake.sources.landing import SCHEMAS, Landing
from wattlake.warehouse.audit import find_key_violations
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.registry import REGISTRY, merge_descriptions, upsert_fields
from wattlake.warehouse.store import Dataset, Table, Transaction
from wattlake.warehouse.transfer import copy_dataset


@pytest.fixture
def landing(spark, landing_dirs):
    return Landing(spark, landing_dirs["awkward"])


def test_copy_preserves_schemas_partitioning_and_values(spark, landing, tmp_path):
    schema = "at timestamp_ntz, day date, raw binary, price decimal(9, 2), tags array<string>, `a b` struct<x double>"
    edge_cases = [
        (
            at("0001-01-01 00:00:00.000001"),
            date(2024, 2, 29),
            b"\x00\xff",
            Decimal("1.50"),
            ["", None],
            (1e-300,),
        )
    ]
    tables = {
        Table("flows", "periodfrom", "month"): landing.table("gas_flows"),
        Table("Meters", "read_at", "year"): landing.table("meter_readings"),
        Table("typed", "day"): create_literal_df(
            spark, [*edge_cases, (None,) * 6], schema
        ),
        Table("updates"): landing.table("registry_updates"),
    }
    with Transaction(Dataset.scratch(spark)) as transaction:
        for table, df in tables.items():
            transaction.replace(table, df)
    source = Catalog.scratch(spark)
    target = Catalog.scratch(spark)
    source.publish("mixed", transaction.result)
    copy_dataset(source, "mixed", target, tmp_path / "copy")
    assert {entry.table for entry in target.tables()} == set(tables)
    for entry in target.tables():
        assert target.read(entry).dtypes == tables[entry.table].dtypes
        assert sorted(map(repr, collect_rows(target.read(entry)))) == sorted(
            map(repr, collect_rows(tables[entry.table]))
        )


def test_publish_does_not_overwrite_user_created_table(spark, landing):
    catalog = Catalog.scratch(spark)
    spark.sql(f"CREATE NAMESPACE {catalog.prefix}mine")
    spark.range(3).write.saveAsTable(f"{catalog.prefix}mine.rates")
    with Transaction(Dataset.scratch(spark)) as transaction:
        transaction.replace(Table("rates"), landing.table("market_rates"))
    with pytest.raises(ValueError, match="not published by this library"):
        catalog.publish("mine", transaction.result)
    assert catalog.read(*catalog.tables()).count() == 3
    assert "default" not in Catalog(spark).datasets()


def test_republish_drops_stale_tables_and_avoids_name_collisions(spark):
    catalog = Catalog.scratch(spark)
    dataset = Dataset.scratch(spark)
    for names in (["gone", "hourly"], ["a b", "a_b", "hourly"]):
        df = create_literal_df(
            spark, zip(names, names), "table_name string, own_name string"
        )
        with Transaction(dataset) as transaction:
            transaction.replace(Table("family", routed=True), df)
        dataset = transaction.result
        catalog.publish("family", dataset)
        published = [
            (entry.table.name, *catalog.read(entry).first())
            for entry in catalog.tables()
        ]
        assert_same_rows(published, zip(names, names))


def test_store_catalog_excludes_unrelated_namespaces(spark, landing, tmp_path):
    catalog = Catalog.scratch(spark)
    spark.sql(f"CREATE NAMESPACE {catalog.prefix}payroll")
    update(landing, tmp_path, ["regions"], catalog=catalog)
    assert catalog.datasets() == ["payroll", "regions"]
    assert Catalog.of_store(spark, tmp_path, catalog.prefix).datasets() == ["regions"]


def test_registry_merge_is_independent_of_batching_and_preserves_stats(spark):
    def create_batch(rows):
        return create_literal_df(spark, rows, SCHEMAS["registry_updates"])

    updates = registry_updates()
    stats_df = create_literal_df(
        spark, [("gas", 7)], "schema_name string, n_rows bigint"
    )
    single_batch = upsert_fields(
        merge_descriptions(Dataset.scratch(spark), create_batch(updates)), stats_df
    )
    incremental = upsert_fields(Dataset.scratch(spark), stats_df)
    for rows in (updates[0::2], updates[1::2], updates[0::2]):
        incremental = merge_descriptions(incremental, create_batch(rows))
    assert_same_rows(
        collect_rows(incremental.read(REGISTRY)),
        collect_rows(single_batch.read(REGISTRY)),
    )
    assert (
        incremental.read(REGISTRY).filter("n_rows = 7").first().description
        == "newest\ntext"
    )


def test_reports_key_violations(landing):
    expected = [("gaps", at("2012-05-01"), 3, 2, False), ("untimed", None, 2, 1, True)]
    assert_same_rows(
        collect_rows(find_key_violations(landing, "meter_readings")), expected
    )


def test_request_filters_buckets_and_aggregates(landing):
    request = {
        "table": "power_series",
        "filters": [
            ["dataset", "like", "load%"],
            ["cell_value", "not.is", None],
            ["area", "match", "^D"],
        ],
        "bucket": ["ts", 86400],
        "group_by": ["ts"],
        "aggregates": {"mean": ["avg", "cell_value"]},
        "order": [["mean", "desc"]],
    }
    assert collect_rows(answer(landing.tables(), request)) == [
        (at("2024-04-15"), 7.5),
        (at("2024-03-15"), 0.0),
    ]
    injection_request = {
        "table": "auctions",
        "select": ["horizon"],
        "filters": [["corridor", "eq", "' or 1=1 --"]],
    }
    assert collect_rows(answer(landing.tables(), injection_request)) == []


def test_request_on_stored_table_prunes_partitions(spark, landing, tmp_path):
    catalog = Catalog.scratch(spark)
    update(landing, tmp_path, ["households"], catalog=catalog)
    # Deliberately corrupt the Parquet files in all other daily partitions so that scanning one would fail.
    for file in tmp_path.rglob("period_start=*/*.parquet"):
        if file.parent.name != "period_start=2012-05-01":
            file.write_text("damaged")
    filters = [
        ["read_at", "gt", "2012-04-30 12:00"],
        ["read_at", "lte", "2012-05-01 00:00"],
    ]
    request = {
        "table": "households.consumption",
        "filters": filters,
        "aggregates": {"kwh": ["sum", "energy_kwh"]},
    }
    assert collect_rows(query_catalog(catalog, request)) == [(6.0,)]


def test_open_for_sql_registers_time_bucket_and_capacity_functions(
    spark, landing, tmp_path
):
    update(landing, tmp_path, ["national_statistics"], catalog=Catalog.scratch(spark))
    open_for_sql(spark, tmp_path, Catalog.scratch(spark).prefix)
    totals_df = spark.sql(
        "SELECT total_production FROM national_capacity_totals() WHERE year = :year",
        {"year": 2019},
    )
    assert collect_rows(totals_df) == [(3.0,)]
    for ts in (at("1969-12-31 23:59:59.5"), at("2024-03-31 02:44:59.999999")):
        bucket_df = spark.sql(
            f"SELECT time_bucket(INTERVAL 15 MINUTES, TIMESTAMP_NTZ '{ts}')"
        )
        assert collect_rows(bucket_df) == [
            (ts - (ts - at("1970-01-01")) % timedelta(minutes=15),)
        ]


@pytest.mark.parametrize(
    "fault",
    [
        {"table": "secrets"},
        {"having": []},
        {"select": ["horizon; drop"]},
        {"filters": [["price", "eq", 1]]},
        {"filters": [["horizon", "resembles", "x"]]},
        {"aggregates": {"x": ["reflect", "horizon"]}},
        {"order": [["horizon", "sideways"]]},
        {"limit": -1},
    ],
)
def test_rejects_invalid_request(landing, fault):
    with pytest.raises(BadRequest):
        answer({"auctions": landing.table("auctions")}, {"table": "auctions"} | fault)


def test_cli_end_to_end_from_landing_to_export(spark, landing_dirs, tmp_path, capsys):
    def run_export(*args):
        folder = tmp_path / f"export-{args[0]}"
        main([*args, "--csv", str(folder)])
        return [
            row
            for part in sorted(folder.glob("*.csv"))
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    landing_args = ["--landing", landing_dirs["awkward"]]
    store_args = ["--store", str(tmp_path / "store")]
    main(["update", "weather", "regions", *landing_args, *store_args])
    main(["stream", "gas_gauge", *landing_args, *store_args])
    main(["registry", *landing_args, *store_args])
    main(["copy", "weather", *store_args, "--target", str(tmp_path / "other")])
    main(["jobs"])
    assert "meter_gap_fill" in capsys.readouterr().out
    query = "SELECT n_rows, coverage_wkt FROM public.registry WHERE schema_name = :name"
    (registry_row,) = run_export(
        "sql", query, "--parameters", '{"name": "weather"}', *store_args
    )
    request = json.dumps(
        {"table": "weather.raw_grid", "aggregates": {"n_rows": ["count", "*"]}}
    )
    assert run_export("request", request, "--store", str(tmp_path / "other")) == [
        {"n_rows": registry_row["n_rows"]}
    ]
    assert registry_row["coverage_wkt"].startswith("POLYGON")
    assert run_export("run", "resold_bid_count", *landing_args) == [
        {"distinct_bids": "40", "resold_bids": "20"}
    ]

"""Plain Python reference implementations of jobs over landing tables that are hard to express in SQL."""

from datetime import datetime, timedelta

from tests.plain.reading import grouped, known

COPIED_COLUMNS = {
    "gas_flows": (
        "operatorkey operatorlabel pointkey pointlabel directionkey indicator_name flowstatus itemremarks",
        "periodfrom periodto flow_value lastupdate",
    ),
    "meter_readings": ("lclid stdortou kwh_hh", "read_at"),
    "registry_updates": (
        "schema_name data_date data_source license description contact temporal_start temporal_end",
        "update_id submitted_at",
    ),
}


def _latest_power_rows(tables):
    return tables.latest("power_series", "area dataset column_label ts", "fetched_at")


def dataset_copy(tables):
    for table, (string_columns, other_columns) in COPIED_COLUMNS.items():
        rows = tables.rows(table)
        for column in string_columns.split() + other_columns.split():
            values = known(row[column] for row in rows)
            char_count = (
                sum(map(len, values)) if column in string_columns.split() else None
            )
            yield table, column, len(rows), len(rows) - len(values), len(
                set(values)
            ), char_count


def incremental_backfill_resume(tables):
    initial_range = datetime(2024, 3, 31, 12), datetime(2024, 4, 1)
    backfill_start = datetime(2015, 1, 1)
    runs = (
        initial_range,
        initial_range,
        (backfill_start, datetime(2024, 4, 1, 12)),
        (backfill_start, datetime(2024, 5, 1)),
    )
    for dataset, timestamps in grouped(
        (row["dataset"], row["ts"]) for row in _latest_power_rows(tables)
    ).items():
        stored = []
        for run_no, (start, end) in enumerate(runs, 1):
            batches = {"initial": [ts for ts in timestamps if start <= ts < end]}
            if stored:
                min_ts, max_ts = min(stored), max(stored)
                batches = {
                    "backfill": [ts for ts in timestamps if start <= ts < min_ts],
                    "forward": [
                        ts
                        for ts in timestamps
                        if max_ts < ts < end and max_ts < end - timedelta(hours=1)
                    ],
                }
            for direction, batch in batches.items():
                stored += batch
                if batch:
                    yield dataset, run_no, direction, len(batch), min(batch), max(batch)


def renewable_share_tracing(tables):
    renewable_keywords = (
        "Solar",
        "Wind",
        "Biomass",
        "Geothermal",
        "Run-of-river",
        "Reservoir",
        "renewable",
    )
    positive_rows = (
        row for row in _latest_power_rows(tables) if (row["cell_value"] or 0) > 0
    )
    columns = ("dataset", "area", "column_label", "cell_value")
    for ts, cells in grouped(
        (row["ts"], [row[name] for name in columns]) for row in positive_rows
    ).items():
        generation = grouped(
            (area, (mw, mw * any(keyword in label for keyword in renewable_keywords)))
            for dataset, area, label, mw in cells
            if dataset == "generation" and "Actual Consumption" not in label
        )
        area_totals = {
            area: [sum(column) for column in zip(*rows)]
            for area, rows in generation.items()
        }
        inflows = grouped(
            (label, (area, mw))
            for dataset, area, label, mw in cells
            if dataset == "crossborder_flows"
            and area != label
            and {area, label} <= area_totals.keys()
        )
        imports = {area: sum(mw for _, mw in inflows[area]) for area in area_totals}
        shares, previous_shares = dict.fromkeys(area_totals, 0.0), None
        while shares != previous_shares:
            previous_shares = dict(shares)
            for area, (generated_mw, renewable_mw) in area_totals.items():
                renewable_mw += sum(
                    mw * shares[exporter] for exporter, mw in inflows[area]
                )
                shares[area] = renewable_mw / (generated_mw + imports[area])
        yield from (
            (area, ts, area_totals[area][0], imports[area], shares[area])
            for area in area_totals
        )

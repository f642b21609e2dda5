"""Plain Python reference implementations of jobs that read delimited files."""

import re
from datetime import UTC, datetime, timedelta
from itertools import groupby
from zoneinfo import ZoneInfo

from tests.plain.reading import (
    Tables,
    day,
    first_value_by_key,
    german,
    grouped,
    has_failed,
    integer,
    known,
    mean,
    number,
    records,
    time,
    total,
)

COUNTRIES = "GERMANY NETHERLANDS BELGIUM AUSTRIA SLOVENIA CZECH_REPUBLIC DENMARK FRANCE SWITZERLAND".split()
COUNTRY_CODES = dict(zip(COUNTRIES, "DE NL BE AT SI CZ DK FR CH".split()))
GERMAN_TIME_FORMAT = "%d.%m.%Y %H:%M"


def _tender_lines(tables, feed):
    for path, row in tables.lines(feed):
        product = row.get("PRODUCT") or row.get("PRODUCTNAME")
        if "DELIVERY_DATE" in row:
            yield (
                path,
                path.split("/")[0],
                time(row["DELIVERY_DATE"], "%Y-%m-%d"),
                None,
                product,
            ), row, None
        elif (
            match := re.fullmatch(r"[A-Za-z]+_(\d\d)_(\d\d)", product or "")
        ) and match[1] < match[2]:
            days = [time(row[name], "%Y-%m-%d") for name in ("DATE_FROM", "DATE_TO")]
            period = [
                start and start + timedelta(hours=int(hour))
                for start, hour in zip(days, match.groups())
            ]
            yield (path, path.split("/")[0], *period, product), row, int(
                match[2]
            ) - int(match[1])


def _to_hourly_price(header, text, hours):
    value = number(text)
    return (
        value / hours
        if value and re.search(r"(^|_)CAPACITY_PRICE_\[EUR/MW]$", header)
        else value
    )


def _unpivot_by_area(tables, feed, measures):
    for id_values, row, hours in _tender_lines(tables, feed):
        areas = {}
        for header, text in row.items():
            for index, suffixes in enumerate(measures):
                for suffix in filter(header.endswith, suffixes):
                    area = re.sub("_(COUNTRY|BLOCK)$", "", header.removesuffix(suffix))
                    areas.setdefault(area, [None] * len(measures))[index] = (
                        _to_hourly_price(header, text, hours)
                    )
        yield from (
            (*id_values, COUNTRY_CODES.get(area, area), *values)
            for area, values in areas.items()
            if known(values)
        )


def reserve_demand_ingest(tables):
    return _unpivot_by_area(
        tables,
        "reserve_demand",
        [["_DEMAND_[MW]"], ["_EXPORT_LIMIT_[MW]"], ["_CORE_PORTION_[MW]"]],
    )


def reserve_fcr_result_ingest(tables):
    balance = ["_DEFICIT(-)_SURPLUS(+)_[MW]", "_IMPORT(-)_EXPORT(+)_[MW]"]
    rows = _unpivot_by_area(
        tables,
        "reserve_fcr",
        [["_DEMAND_[MW]"], ["_SETTLEMENTCAPACITY_PRICE_[EUR/MW]"], balance],
    )
    return [(row[0], *row[2:]) for row in rows]


def reserve_frr_result_ingest(tables):
    stats = ("MIN", "AVERAGE", "MARGINAL")
    capacity = [
        [f"_{stat}_CAPACITY_PRICE_[EUR/MW]", f"_{stat}_CAPACITY_PRICE_[(EUR/MW)/h]"]
        for stat in stats
    ]
    energy = [[f"_{stat}_ENERGY_PRICE_[EUR/MWh]"] for stat in stats]
    volumes = [["_IMPORT(-)_EXPORT(+)_[MW]"], ["_SUM_OF_OFFERED_CAPACITY_[MW]"]]
    return _unpivot_by_area(tables, "reserve_frr", capacity + volumes + energy)


def reserve_bid_ingest(tables):
    for id_values, row, hours in _tender_lines(tables, "reserve_bid"):
        area = (
            None
            if row["COUNTRY"] in (None, "-", "n.a.", "n.e.")
            else row["COUNTRY"].upper()
        )
        prices = [
            _to_hourly_price(header, text, hours)
            for header, text in row.items()
            if header.startswith("CAPACITY_P")
        ]
        measures = (
            "ENERGY_PRICE_[EUR/MWh]",
            "OFFERED_CAPACITY_[MW]",
            "ALLOCATED_CAPACITY_[MW]",
        )
        yield (
            *id_values,
            COUNTRY_CODES.get(area, area),
            total(prices),
            *(number(row.get(name)) for name in measures),
        )


def schema_drift_report(tables):
    def normalize_column_name(header):
        header = (
            header.lower()
            .replace("(eur/mw)/h", "eur_mwh")
            .replace("productname", "product")
        )
        return re.sub(r"[][()+-]", "", re.sub("[/ ]", "_", header))

    feeds = ("reserve_demand", "reserve_fcr", "reserve_frr", "reserve_bid")
    columns_by_table = {}
    for path, header in sorted(
        (path, header) for feed in feeds for path, header, _ in tables.sheets(feed)
    ):
        table, columns = path.split("/")[0], set(map(normalize_column_name, header))
        seen = columns_by_table.setdefault(table, set())
        yield from (
            (path, column, table, "added" if column in columns else "missing")
            for column in columns ^ seen
        )
        seen |= columns


def _market_lines(tables):
    for path, row in tables.lines("market_data", delimiter=";"):
        start, end = (
            time(row.pop(name), GERMAN_TIME_FORMAT)
            for name in ("Datum von", "Datum bis")
        )
        if start:
            yield path, start, end and end - start, row


def market_data_ingest(tables):
    seen = set()
    for path, start, duration, row in _market_lines(tables):
        local_start = start.replace(
            tzinfo=ZoneInfo("Europe/Berlin"), fold=(path, start) in seen
        )
        seen.add((path, start))
        utc_start = local_start.astimezone(UTC).replace(tzinfo=None)
        for header, text in row.items():
            utc_end = None if duration is None else utc_start + duration
            yield (
                path,
                *path.split("/")[:2],
                utc_start,
                utc_end,
                header.lower().replace(" ", "_"),
                german(text),
            )


def market_generation_power(tables):
    powers = grouped(
        (
            (path.split("/")[1], start.date(), header.removesuffix(" [MWh]")),
            (
                german(text) / (duration / timedelta(hours=1))
                if duration and german(text) is not None
                else None
            ),
        )
        for path, start, duration, row in _market_lines(tables)
        for header, text in row.items()
        if path.startswith("generation/")
    )
    return [(*key, mean(values), len(known(values))) for key, values in powers.items()]


def system_balance_ingest(tables):
    start_times = {
        "redispatch": "2021-10-01",
        "aktivierte_srl": "2014-02-25 23:00",
        "aktivierte_mrl": "2011-06-26 22:00",
    }
    start_times |= dict.fromkeys(
        ["value_of_avoided_activation", "nrv_saldo", "rz_saldo"], "2023-11-01"
    )
    for path, header, rows in tables.sheets("system_balance", delimiter=";"):
        table = path.split("/")[0]
        start = datetime.fromisoformat(start_times.get(table, "2011-03-31 22:00"))
        end = datetime(2024, 4, 1 if table in ("nrv_saldo", "rz_saldo") else 30)
        for row in rows:
            period = [time(text, "%Y-%m-%d %H:%M UTC") for text in row[:2]]
            if table in ("prognose_solar", "prognose_wind") or (
                period[0] and start <= period[0] < end
            ):
                for name, text in zip(header[2:], row[2:]):
                    yield path, table, *period, re.sub(
                        "[()]", "", name.lower()
                    ).replace(" ", "_"), german(text)


def exchange_report_routing(tables):
    for path, text in tables.texts("exchange_report").items():
        lines = [
            [cell.strip() for cell in line.split(";")] for line in text.split("\n")
        ]
        headers = {
            line[0][12:-1]: line[1:]
            for line in lines
            if line[0].startswith("# Data type(")
        }
        path_parts = path.split("/")
        for line_no, (tag, *cells) in enumerate(lines, 1):
            if (
                tag in ("ST", "PR", "OT", "SP", "IL")
                and tag in headers
                and "archive" not in path.lower()
            ):
                null_row = dict.fromkeys(
                    headers[tag]
                    + (["Strike", "Underlying", "Type"] if tag in ("PR", "OT") else [])
                )
                table = "_".join([*path_parts[1 : path_parts.index("csv")], tag])
                for name, cell in (null_row | dict(zip(headers[tag], cells))).items():
                    yield path, line_no, name, table, cell or None, german(cell)


def _read_trades(tables):
    for path, row in tables.lines("exchange_trade", skip=1):
        if "intraday_transactions" in path and "archive" not in path.lower():
            trade = (
                path,
                f"power_{path.split('/')[2]}_spot",
                integer(row["Trade ID"]),
                day(row["Date"]),
                integer(row["Hour from"]),
                time(row["Time Stamp"]),
                row["Market Area Buy"],
                row["Market Area Sell"],
                number(row.get("Quantity (MW)", row.get("Volume (MW)"))),
                number(row["Price (EUR)"]),
            )
            yield (path, *row.values()), trade


def exchange_trade_ingest(tables):
    return [trade for _, trade in _read_trades(tables)]


def intraday_price_summary(tables):
    trades_by_hour = grouped(
        ((path.split("/")[2], date, hour), (ts, trade_id, price, volume))
        for path, _, trade_id, date, hour, ts, _, _, volume, price in dict(
            _read_trades(tables)
        ).values()
        if None not in (trade_id, date, hour, ts, volume, price) and volume > 0
    )
    for key, trades in trades_by_hour.items():
        _, _, prices, volumes = zip(*sorted(trades))
        turnover = sum(price * volume for price, volume in zip(prices, volumes))
        yield *key, len(trades), sum(volumes), turnover / sum(volumes), min(
            prices
        ), max(prices), prices[-1]


def plant_list_load(tables):
    for path, row in tables.lines("plant_list"):
        coordinates = number(row["lon"]), number(row["lat"])
        if row["eic_code"] and None not in coordinates:
            attributes = (
                row[name] for name in ("eic_code", "name", "company", "country")
            )
            yield path, *attributes, number(row["capacity"]), row[
                "energy_source"
            ], *coordinates


def national_capacity_totals(tables):
    capacities = grouped(
        (
            (integer(row["year"]), row["country"], row["technology"]),
            number(row["capacity"]),
        )
        for _, row in tables.lines("national_capacity")
    )
    return [(*key, total(values)) for key, values in capacities.items()]


def capacity_factor_load(tables):
    for path, header, rows in tables.sheets("capacity_factor"):
        for ts, *cells in rows:
            for name, text in zip(header[1:], cells):
                if path.startswith("solar/"):
                    yield path, "capacity_solar", time(ts), name.lower(), number(text)
                elif name.endswith(("_ON", "_OFF")):
                    country, *_, site_type = name.lower().split("_")
                    yield path, f"capacity_wind_{site_type}", time(ts), country, number(
                        text
                    )


def solar_feedin_ingest(tables):
    for path, text in tables.latin1("solar_feedin").items():
        header, *rows = records(text, skip=4)
        for ts, *cells in rows if len(rows) * (len(header) - 1) > 1 else []:
            for plant, cell in zip(header[1:], cells):
                yield path.split("/")[0], plant, time(ts, GERMAN_TIME_FORMAT), german(
                    cell
                )


def charger_register_load(tables):
    def identity(text):
        return text

    def parse_date(text):
        return day(text, "%d.%m.%Y")

    parsers = (
        integer,
        identity,
        integer,
        german,
        parse_date,
        identity,
        identity,
        german,
        german,
    )
    for path, text in tables.latin1("charger_register").items():
        for row in records(text, skip=10, delimiter=";")[1:]:
            yield path, *(parse(cell) for parse, cell in zip(parsers, row))


def appliance_load_ingest(tables):
    columns = ["Aggregate", *(f"Appliance{index}" for index in range(1, 10))]
    for path, row in tables.lines("appliance_load"):
        if time(row["Time"]):
            yield path, time(row["Time"]), *(integer(row.get(name)) for name in columns)


def synthetic_profile_load(tables):
    for path, text in tables.texts("synthetic_profile").items():
        header_index = next(
            index
            for index, line in enumerate(text.split("\n"))
            if not line.startswith("#")
        )
        header, *rows = records(text, skip=header_index, delimiter=";")
        for row in rows:
            ts = integer(row[2]) and datetime(1970, 1, 1) + timedelta(
                seconds=int(row[2])
            )
            for name, cell in zip(header[3:], row[3:]):
                if name:
                    yield path.removesuffix(".dat").replace("/", "_"), ts, name, number(
                        cell
                    )


def heat_profile_load(tables):
    for path, row in tables.lines("heat_profile"):
        utc, local = (
            datetime.fromisoformat(row.pop(name))
            for name in ("utc_timestamp", "cet_cest_timestamp")
        )
        time_fields = (
            utc.replace(tzinfo=None),
            local.replace(tzinfo=None),
            local.utcoffset() // timedelta(minutes=1),
        )
        yield from (
            (path, *time_fields, *name.split("_", 1), number(text))
            for name, text in row.items()
        )


def building_typology_load(tables):
    for path, text in tables.texts("building_typology").items():
        columns = [None, *zip(*records(text, skip=14, delimiter=";"))]
        for row in range(len(columns[1])):
            cells = {
                index: known(columns[index][row::-1] + columns[index][row:])[0]
                for index in range(52, 76)
            }
            renovation = {"1": "Unsaniert", "2": "Saniert"}.get(cells[58][2], "Modern")
            heating = {"0": "Gas", "1": "Bio"}.get(cells[58][1], "Strom")
            age_class = (
                cells[57]
                .replace(" ... ", "-")
                .replace("- ...", "")
                .replace("... -", "")
            )
            method = (
                "A"
                if "Standard" in cells[52]
                else "B" if "korrigiert" in cells[52] else cells[52]
            )
            first_year = int(re.search(r"\d{4}", cells[57])[0])
            year_range = 1800 if first_year == 1859 else first_year, integer(
                cells[57][-4:]
            ) or 2023
            metrics = [number(cells[index]) for index in range(60, 76)]
            type_id = "_".join([cells[54], age_class, renovation, heating, method])
            yield path, row + 1, type_id, renovation, heating, *year_range, *metrics[
                :2
            ], metrics[2:]


def sector_balance_ingest(tables):
    for path, header, rows in tables.sheets("sector_balance"):
        _, folder, sheet = path.removesuffix(".csv").split("/")
        section, zone = folder.split("_", 1)[1].rsplit("_", 1)
        n_label_cols = 2 if section in ("EnergyBalance", "EmissionBalance") else 1
        row_by_label = first_value_by_key(
            ("_".join(cell or "" for cell in row[:n_label_cols]).strip("_"), row)
            for row in rows
        )
        for index, name in enumerate(
            header if sheet not in ("index", "cover", "RES_hh_eff") else []
        ):
            if re.fullmatch(r"\d{4}", name or "") and known(
                number(row[index]) for row in rows
            ):
                for label in filter(None, row_by_label):
                    yield path, int(
                        name
                    ), label, f"{section}_{sheet}".lower(), zone, number(
                        row_by_label[label][index]
                    )


def reserve_merit_order(tables):
    bids_by_product = grouped(
        (
            (table, start, product),
            (known([capacity_price, energy_price])[0], offered_mw),
        )
        for _, table, start, _, product, _, capacity_price, energy_price, offered_mw, _ in reserve_bid_ingest(
            tables
        )
        if offered_mw is not None and known([capacity_price, energy_price])
    )
    for key, bids in bids_by_product.items():
        for price, volumes in grouped(bids).items():
            cumulative_mw = sum(
                volume for bid_price, volume in bids if bid_price <= price
            )
            yield *key, price, len(volumes), sum(volumes), cumulative_mw, sum(
                volume for _, volume in bids
            )


def reserve_missing_days(tables):
    files = {
        (row["feed"], row["file_path"])
        for row in tables.rows("text_files")
        if row["feed"].startswith("reserve")
    }
    valid_prefixes = {
        path.rpartition("_")[0]
        for feed in {feed for feed, _ in files}
        for path in tables.texts(feed)
    }
    start = day("2020-02-01")
    today = day("2024-05-01")
    calendar = [start + timedelta(offset) for offset in range((today - start).days)]
    for table in {path.split("/")[0] for _, path in files}:
        for is_present, dates in groupby(
            calendar, lambda date: f"{table}/{date}" in valid_prefixes
        ):
            if not is_present:
                dates = list(dates)
                yield table, dates[0], dates[-1], len(dates)


def download_ledger_sync(tables):
    cutoffs, loaded = (
        datetime(2024, 5, 1, 12),
        datetime(2024, 5, 2, 6),
        datetime.max,
        datetime.max,
    ), {}
    for run_no, cutoff in enumerate(cutoffs, 1):
        snapshot = Tables(tables.folder, [("fetched_at", "<", cutoff)])
        for feed, job in (
            ("market_data", market_data_ingest),
            ("exchange_trade", exchange_trade_ingest),
        ):
            files = [
                row
                for row in snapshot.latest("text_files", "feed file_path", "file_id")
                if row["feed"] == feed
            ]
            ids = {(feed, row["file_path"]): row["file_id"] for row in files}
            n_new = len(ids.keys() - loaded)
            n_replaced = sum(
                loaded.get(key, file_id) < file_id for key, file_id in ids.items()
            )
            n_failed = sum(has_failed(row["payload"]) for row in files)
            values = [row[-1] for row in job(snapshot)]
            yield run_no, feed, n_new, n_replaced, n_failed, len(values), total(
                values
            ) or 0
            loaded |= ids

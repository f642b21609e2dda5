"""Reference implementations of jobs that parse JSON, XML and HTML responses."""

import html
import re
from datetime import datetime, timedelta
from xml.etree import ElementTree

import numpy as np

from tests.plain.reading import (
    day,
    first_value_by_key,
    german,
    grouped,
    has_failed,
    known,
    number,
    times,
    total,
)


def _index_by_date(entries, date_format="%Y-%m-%dT00:00:00Z", date_field="date"):
    entries_by_date = first_value_by_key(
        (day(entry[date_field], date_format), entry) for entry in entries
    )
    return {date: entries_by_date[date] for date in sorted(known(entries_by_date))}


def _rates_by_date(tables, symbol):
    rows = tables.rows("market_rates")
    return {
        row["rate_date"]: row["close_rate"] for row in rows if row["symbol"] == symbol
    }


def _nearest_rate(rates, dates, date):
    candidates = [other for other in dates if other >= date] + [
        other for other in reversed(dates) if other < date
    ]
    return next(iter(known(map(rates.get, candidates))), None)


def oil_price_eur(tables):
    usd_eur_rates = _rates_by_date(tables, "USDEUR")
    futures = _rates_by_date(tables, "CRUDE")
    for product, text in tables.pages("oil_price").items():
        try:
            entries = _index_by_date(
                [element.attrib for element in ElementTree.fromstring(text)],
                "%Y-%m-%d",
                "data",
            )
        except ElementTree.ParseError:
            continue
        for date, entry in entries.items():
            price = number(entry["val"])
            rate = _nearest_rate(usd_eur_rates, entries, date)
            price_eur = times(price, rate)
            yield product, date, price, rate, _nearest_rate(
                futures, entries, date
            ), price_eur, times(price_eur, 1 / 1590)


def gas_price_eur(tables):
    rates = _rates_by_date(tables, "PLNEUR")
    for product, document in tables.documents("gas_price").items():
        for date, entry in (entries := _index_by_date(document)).items():
            price = entry["price"]
            rate = _nearest_rate(rates, entries, date)
            yield product, date, price, rate, times(price, rate), times(
                times(price, rate), 0.001
            )


def coal_price_eur(tables):
    rates = sorted(_rates_by_date(tables, "PLNEUR").items())
    for product, document in tables.documents("coal_price").items():
        rate = None
        for date, entry in _index_by_date(document).items():
            if date.day == 1:
                rate = next(
                    iter(
                        known(
                            close_rate
                            for rate_date, close_rate in rates
                            if rate_date >= date
                        )
                    ),
                    rate,
                )
            eur_per_gj = times(entry["pscmi1_pln_per_gj"], rate)
            yield product, date, rate, eur_per_gj, times(
                entry["pscmi1_pln_per_t"], rate
            ), times(eur_per_gj, 0.0036)


def carbon_price_daily(tables):
    for product, document in tables.documents("carbon_price").items():
        entries = _index_by_date(document)
        for offset in range((max(entries) - min(entries)).days + 1 if entries else 0):
            date = min(entries) + timedelta(offset)
            yield product, date, entries[
                min(other for other in entries if other >= date)
            ]["price"], date not in entries


def gas_reference_load(tables):
    pages = {
        key: document[key.split("/")[0]]
        for key, document in tables.documents("gas_reference").items()
    }
    fields = grouped(
        (key.split("/")[0], name.lower())
        for key, page in pages.items()
        for row in page
        for name in row
    )
    for key, page in pages.items():
        table = key.split("/")[0]
        columns = set(fields[table])
        for record_no, record in enumerate(page, 1):
            normalized = {name.lower(): value for name, value in record.items()}
            yield from (
                (key, record_no, name, table.lower(), normalized.get(name) or None)
                for name in columns
            )


def gas_network_components(tables):
    components = {}
    for document in tables.documents("gas_reference").values():
        for edge in document.get("Interconnections", []):
            endpoints = filter(
                None, (edge.get("fromOperatorKey"), edge.get("toOperatorKey"))
            )
            merged = set().union(
                *(components.get(endpoint, {endpoint}) for endpoint in endpoints)
            )
            components |= dict.fromkeys(merged, merged)
    return [
        (operator, min(component), len(component))
        for operator, component in components.items()
    ]


def gas_storage_ingest(tables):
    measures = ("gasInStorage", "injection", "withdrawal", "inventory", "sendOut")
    for key, document in tables.documents("gas_storage").items():
        parents = document["data"]
        for level in ("country", "company", "location"):
            nodes = [
                (parent, node)
                for parent in parents
                for node in parent.get("children") or []
            ]
            for parent, node in nodes:
                attributes = (
                    parent["name"],
                    node["name"],
                    node.get("code"),
                    node.get("status"),
                )
                values = (number(node.get(name)) for name in measures)
                yield key.split("/")[0], level, day(
                    node.get("gasDayStart")
                ), *attributes, *values
            parents = [node for _, node in nodes]


def _fit_spline(points):
    """Fit a not-a-knot spline as a cubic polynomial plus one truncated cubic per effective interior knot."""
    xs = np.array(list(points))
    ys = np.array(list(points.values()))

    def evaluate_basis(x):
        scaled_x, knots = ((value - xs.mean()) / np.ptp(xs) for value in (x, xs[2:-2]))
        return [
            1,
            scaled_x,
            scaled_x**2,
            scaled_x**3,
            *np.maximum(scaled_x - knots, 0) ** 3,
        ]

    coefficients = np.linalg.solve([evaluate_basis(x) for x in xs], ys)
    return lambda x: (
        float(coefficients @ evaluate_basis(x)) if xs[0] < x < xs[-1] else 0
    )


def non_null_curve_points(document):
    pairs = zip(document["data"]["labels"], document["data"]["datasets"][0]["data"])
    return {speed: power for speed, power in pairs if power is not None}


def turbine_curve_load(tables):
    sorted_charts = sorted(
        tables.documents("turbine_curve").items(), key=lambda item: int(item[0])
    )
    curves = {}
    for model, document in first_value_by_key(
        (chart["data"]["datasets"][0]["label"], chart) for _, chart in sorted_charts
    ).items():
        points = non_null_curve_points(document)
        interpolate = _fit_spline(points) if len(points) > 3 else lambda speed: 0
        curves[model] = {
            speed: max(points.get(speed, interpolate(speed)), 0)
            for speed in document["data"]["labels"]
        }
    wind_speeds = {
        speed
        for curve in curves.values()
        for speed, power in curve.items()
        if power > 1e-6
    }
    return [
        (model, speed, curve.get(speed, 0))
        for model, curve in curves.items()
        for speed in wind_speeds
    ]


def grid_fee_load(tables):
    responses = tables.documents("grid_fee")
    rows = tables.lines("postcode_list", delimiter=";", quotechar="'")
    for district, postcodes in grouped(
        (row["NUTS3"], row["CODE"]) for _, row in rows if row["NUTS3"]
    ).items():
        if min(postcodes) in responses:
            prices = responses[min(postcodes)].get("prices") or {}
            fee_types = ("working_price_grid", "power_price_grid", "fee_measurement")
            yield district, min(postcodes), *(
                (prices.get(fee_type) or {}).get("value_vat") for fee_type in fee_types
            )


def _strip_html(markup):
    return (
        html.unescape(re.sub("<[^>]*>", "", markup))
        .replace("\N{NO-BREAK SPACE}", " ")
        .strip()
    )


def charging_price_load(tables):
    listings = [
        document["station_list"]["summaries"]
        for document in tables.documents("station_list").values()
    ]
    pages = tables.pages("station_price")
    for device_id, station in {
        station["device_id"]: station for listing in listings for station in listing
    }.items():
        lines = [
            line.strip()
            for line in _strip_html(pages.get(str(device_id), "")).splitlines()
            if line.strip()
        ]
        energy_price = 0
        parking_price = 0
        owner = "unknown customer"
        for line in lines:
            if line.startswith("Preis (Festgelegt von "):
                owner = line[22:].replace(")", "").strip()
            if (amount := german(line.split(" ")[0])) is not None:
                energy_price = amount if line.endswith("€/kWh") else energy_price
                parking_price = {"€/Std.": amount, "€/Min.": amount * 60}.get(
                    line[-6:], parking_price
                )
        yield device_id, station["lat"], station[
            "lon"
        ], energy_price, parking_price, owner, "</br> ".join(lines)


def _parse_range(text, bounds_by_prefix):
    endpoints = [german(part.strip()) for part in text.split("-")]
    if len(known(endpoints)) == len(endpoints) == 2:
        return endpoints
    for prefix, bounds in bounds_by_prefix.items():
        if (
            text.startswith(prefix)
            and (value := german(text.removeprefix(prefix).strip())) is not None
        ):
            return [value if bound is ... else bound for bound in bounds]
    return None, None


def heat_price_load(tables):
    for key, page in tables.pages("heat_price").items():
        rows = [
            re.findall(r"(?s)<td.*?</td>", row)
            for row in page.split("</table>")[0].split("<tr")[1:]
        ]
        for row_no, cells in enumerate(
            (list(map(_strip_html, row)) for row in rows if len(row) == 12), 1
        ):
            cleaned_cells = [
                cell.replace("%", "").replace("MW", "").strip() for cell in cells
            ]
            yield (
                key,
                row_no,
                *(cell or None for cell in cells[:2]),
                *map(german, cleaned_cells[2:5]),
                day(cells[5], "%d.%m.%Y"),
                *_parse_range(
                    cleaned_cells[6], {"bis ": (0, ...), "größer ": (..., None)}
                ),
                *map(german, cleaned_cells[7:9]),
                *_parse_range(
                    cleaned_cells[9],
                    {"bis ": (None, ...), "<": (None, ...), "": (..., ...)},
                ),
                *map(german, cleaned_cells[10:]),
            )


def page_link_discovery(tables):
    for key, page in tables.pages("index_page").items():
        dropdowns = re.findall(r'(?s)<select[^>]* class="([^"]*)"(.*?)</select>', page)
        options = next(
            (
                markup
                for classes, markup in dropdowns
                if "chosen-select" in classes.split()
            ),
            "",
        )
        matches = {
            "export": re.findall(r'https://files\.example/export[^"]*', page)[:1],
            "unit": re.findall(r"login\.php\?p=;(\w\w);", page),
            "turbine": list(
                filter(None, re.findall(r'<option[^>]* value="([^"]*)"', options))
            ),
        }
        yield from (
            (key, kind, position, text)
            for kind in matches
            for position, text in enumerate(matches[kind], 1)
        )


def _meter_responses(tables):
    """Yield the building, start date, medium and samples of each non-empty response, ordered by start date."""
    documents = tables.documents("building_meter")
    for start_date, medium, building in sorted(
        key.split("/")[::-1] for key in documents
    ):
        response = documents[f"{building}/{medium}/{start_date}"]
        usage, temperatures = (
            first_value_by_key(series["data"])
            for series in response["result"]["series"]
        )
        if usage and temperatures:
            yield building, start_date, medium, {
                ts: (usage[ts], temperatures[ts]) for ts in usage if ts in temperatures
            }


def consumption_series(tables):
    """Return the first non-null reading for each building, medium and timestamp."""
    documents = tables.documents("building_meter")
    readings = (
        ((building, medium, ts), value)
        for start_date, medium, building in sorted(
            key.split("/")[::-1] for key in documents
        )
        for ts, value in first_value_by_key(
            documents[f"{building}/{medium}/{start_date}"]["result"]["series"][0][
                "data"
            ]
        ).items()
    )
    return first_value_by_key(
        (key, value) for key, value in readings if value is not None
    ).items()


def building_meter_ingest(tables):
    responses = _meter_responses(tables)
    periods = grouped(
        ((building, start), (medium, samples))
        for building, start, medium, samples in responses
    )
    rows = {}
    for (building, _), responses in periods.items():
        by_medium = dict(responses)
        for ts in set.intersection(*map(set, by_medium.values())):
            if (
                len(temperatures := {samples[ts][1] for samples in by_medium.values()})
                == 1
            ):
                values = [
                    by_medium[name][ts][0] if name in by_medium else None
                    for name in ("strom", "wasser", "waerme")
                ]
                rows.setdefault(
                    (building, datetime(1970, 1, 1) + timedelta(milliseconds=ts)),
                    (*values, *temperatures),
                )
    return [key + values for key, values in rows.items()]


def building_heat_signature(tables):
    samples = first_value_by_key(
        ((building, ts), sample)
        for building, _, medium, response_samples in _meter_responses(tables)
        for ts, sample in response_samples.items()
        if medium == "waerme" and None not in sample
    )
    for building, pairs in grouped(
        (building, sample) for (building, _), sample in samples.items()
    ).items():
        heat, temperature = np.array(pairs).T
        heating_degrees = np.maximum(15 - temperature, 0)
        if len(set(heating_degrees)) > 1:
            slope, intercept = np.polyfit(heating_degrees, heat, 1)
            yield building, len(pairs), intercept, slope, np.sqrt(
                np.mean((heat - intercept - slope * heating_degrees) ** 2)
            )


def gas_interconnection_map(tables):
    readings = tables.latest(
        "gas_flows",
        "indicator_name operatorkey pointkey directionkey periodfrom",
        "lastupdate",
    )
    entry_flows = grouped(
        (row["pointkey"], row["flow_value"])
        for row in readings
        if (row["indicator_name"], row["directionkey"]) == ("Physical Flow", "entry")
    )
    points = {
        (
            link.get("pointKey") or None,
            number(link.get("pointTpMapX")),
            number(link.get("pointTpMapY")),
        )
        for document in tables.documents("gas_reference").values()
        for link in document.get("Interconnections", [])
    }
    return [
        (*point, total(entry_flows[point[0]])) for point in points if None not in point
    ]


def download_health_report(tables):
    logs = (
        row.values()
        for table in ("text_files", "binary_files", "api_responses")
        for row in tables.rows(table)
    )
    for feed, downloads in grouped(
        (feed, (download_id, *rest)) for download_id, feed, *rest in logs
    ).items():
        latest_payloads = {
            source: payload for _, source, _, payload in sorted(downloads)
        }.values()
        total_bytes = sum(
            len(payload.encode() if isinstance(payload, str) else payload)
            for payload in latest_payloads
        )
        last_fetch = max(fetched_at for _, _, fetched_at, _ in downloads)
        yield feed, len(downloads), len(latest_payloads), sum(
            map(has_failed, latest_payloads)
        ), total_bytes, last_fetch

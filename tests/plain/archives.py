"""Reference implementations of jobs that read zip archives."""

import html
import re
from datetime import datetime, timedelta

from tests.plain.reading import german, grouped, known, number, records, time, total

KEY_COLUMNS = (
    "MastrNummer EinheitMastrNummer EegMastrNummer KwkMastrNummer NetzanschlusspunktMastrNummer "
    "Id GenMastrNummer MarktateurMastrNummer"
).split()
STEP_TIMESTAMPS = [
    datetime(2015, 12, 31, 23) + timedelta(minutes=15 * step) for step in range(35136)
]


def grid_frequency_ingest(tables):
    for path, members in tables.archives("grid_frequency"):
        for line in (
            line
            for content in members.values()
            for line in content.decode().splitlines()
            if line
        ):
            if len(members) == 1:
                timestamp_str, value = line.split(";")
                yield path, time(timestamp_str, "%d.%m.%Y %H:%M:%S"), german(value)
            else:
                date_str, time_str, *_, value = line.split(",")
                yield path, time(f"{date_str} {time_str}", "%Y/%m/%d %H:%M:%S"), number(
                    value
                )


def frequency_excursions(tables):
    hz_by_second = grouped(
        (ts, hz) for _, ts, hz in grid_frequency_ingest(tables) if ts and hz is not None
    )
    excursions = []
    for ts, hz in sorted((ts, max(values)) for ts, values in hz_by_second.items()):
        direction = "high" if hz > 50.05 else "low" if hz < 49.95 else None
        if (
            direction
            and excursions
            and excursions[-1][1:3] == (ts - timedelta(seconds=1), direction)
        ):
            start, _, _, duration, extreme = excursions.pop()
            excursions.append(
                (
                    start,
                    ts,
                    direction,
                    duration + 1,
                    (max if direction == "high" else min)(extreme, hz),
                )
            )
        elif direction:
            excursions.append((ts, ts, direction, 1, hz))
    return excursions


def frequency_quarter_hours(tables):
    hz_by_second = grouped(
        sample[1:] for sample in grid_frequency_ingest(tables) if None not in sample
    )
    windows = grouped(
        (ts.replace(minute=ts.minute // 15 * 15, second=0), max(values))
        for ts, values in hz_by_second.items()
    )
    for start, values in windows.items():
        abnormal_count = sum(not 49.95 <= value <= 50.05 for value in values)
        yield start, len(values), abnormal_count, sum(values) / len(values), min(
            values
        ), max(values)


def _read_sites(members, name):
    header, *rows = records(members[f"{name}_tabsep.csv"].decode(), delimiter="\t")
    return {int(row[0]): dict(zip(header, row)) for row in rows}


def _steps(row):
    return [number(row.get(f"time{step}")) for step in range(len(STEP_TIMESTAMPS))]


def industrial_load_ingest(tables):
    for path, members in tables.archives("industrial_load"):
        for table, member in (
            ("load", "load_profiles"),
            ("high_load_times", "hlt_profiles"),
        ):
            for site_id, row in _read_sites(members, member).items():
                yield from (
                    (path, table, site_id, ts, value)
                    for ts, value in zip(STEP_TIMESTAMPS, _steps(row))
                )


def industrial_peak_summary(tables):
    for path, members in tables.archives("industrial_load"):
        master_data = _read_sites(members, "master_data")
        high_load_times = _read_sites(members, "hlt_profiles")
        for site_id, row in _read_sites(members, "load_profiles").items():
            loads, flags = _steps(row), _steps(high_load_times.get(site_id, {}))
            peak = max(known(loads), default=None)
            energy, peak_at = (
                (None, None)
                if peak is None
                else (total(loads) / 4, STEP_TIMESTAMPS[loads.index(peak)])
            )
            high_load_peak = max(
                known(load for load, flag in zip(loads, flags) if flag == 1),
                default=None,
            )
            sector = master_data.get(site_id, {}).get("Sector")
            yield path, site_id, sector, energy, peak, peak_at, (
                energy / peak if peak else None
            ), high_load_peak


def register_shards(tables):
    """Yield the archive path, table name and records of each XML shard in the unit register."""
    for path, members in tables.archives("unit_register"):
        for name, content in members.items():
            if name.endswith(".xml"):
                root_content = re.search(
                    r"(?s)<(\w+)>(.*)</\1>", content.decode("utf-16-le")
                )[2]
                shard = [
                    {
                        field.replace("MaStR", "Mastr"): html.unescape(text).strip()
                        for field, text in re.findall(
                            r"(?s)<(\w+)(?: ?/>|>(.*?)</\1>)", record
                        )
                    }
                    for _, record in re.findall(r"(?s)<(\w+)>(.*?)</\1>", root_content)
                ]
                yield path, name.removesuffix(".xml").split("_")[0], shard


def unit_register_ingest(tables):
    for path, table, shard in register_shards(tables):
        key_column = next(
            (
                column
                for column in KEY_COLUMNS
                if any(column in record for record in shard)
            ),
            None,
        )
        for record in shard:
            for field, text in record.items():
                formats = ("%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f")
                ts = next(iter(known(time(text[:26], fmt) for fmt in formats)), None)
                values = (None, ts) if "Datum" in field else (text, None)
                if text:
                    yield path, table, key_column, record.get(
                        key_column
                    ) or None, field, *values


def catalog_column_search(tables):
    fields = [
        (table, field)
        for _, table, shard in register_shards(tables)
        for record in shard
        for field in record
    ]
    for text in tables.latin1("charger_register").values():
        fields += [
            ("charger_register", name)
            for name in records(text, skip=10, delimiter=";")[0]
        ]
    prefixes = ("lat", "laen", "län", "geo", "land", "country")
    for table, columns in grouped(sorted(set(fields))).items():
        matches = [
            name
            for name in columns
            if (name[0].lower() + name[1:]).startswith(prefixes)
        ]
        yield table, len(columns), ",".join(matches) or None

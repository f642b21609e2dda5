"""Small landing tables that cover edge cases.

All data is synthetic, including the error pages and the truncated and corrupt files.
"""

import bz2
import json
import struct
from datetime import date, timedelta
from itertools import pairwise

from tests.support import at, make_zip

ERROR_PAGE = "<html><body><h1>503</h1>try again later</body></html>"
BOM = "\N{BYTE ORDER MARK}"
HOUR = timedelta(hours=1)


def gas_row(
    time,
    value,
    updated,
    indicator="Physical Flow",
    operator="DE-NET-00000000",
    label="North",
    remark=None,
):
    start = at(time)
    return (
        operator,
        label,
        "P1",
        label,
        "entry",
        indicator,
        start,
        start + HOUR,
        value,
        label,
        remark,
        at(updated),
    )


def power_row(dataset, area, label, time, value, updated="2024-05-01"):
    return area, dataset, label, at(time), value, at(updated)


def weather_row(time, latitude, longitude, ssr, u10=3.0, t2m=280.0):
    return at(time), latitude, longitude, 1, u10, 4.0, t2m, ssr, 0.0


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def multipolygon(*polygons):
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"coordinates": polygons, "type": "MultiPolygon"}


def lines(*texts, end="\n"):
    return "".join(text + end for text in texts)


def gas_flows():
    remarks = ["", " padded ", 'a "quote", a\\ backslash', "two\r\nlines\n"]
    remarks += ["%N", "%0A", "\\N", BOM + "x\x00", '""', "😀"]
    return [
        *(
            gas_row(f"2024-03-31 {hour:02}:00", 1e-7, "2024-04-01", remark=text)
            for hour, text in enumerate(remarks)
        ),
        gas_row("2024-03-25 00:00", 5.0, "2024-03-26"),
        gas_row("2024-03-25 00:00", 5.0, "2024-03-26"),
        gas_row("2024-03-25 00:00", None, "2024-04-02", label=None),
        gas_row(
            "2024-03-25 00:00",
            6.0,
            "2024-04-01 23:59:59.999999",
            "Allocation",
            label="",
        ),
        gas_row("2024-04-02 00:00", -7.5, "2024-04-03"),
        gas_row("2024-04-02 01:00", 1e22, "2024-04-03"),
        gas_row(
            "2023-12-30 23:00", None, "2024-01-01", "Firm Technical", "FR-1", label=None
        ),
        gas_row(
            "2023-12-30 23:00", 2.0, "2024-04-05", "Firm Technical", "FR-2", label=None
        ),
        gas_row("2024-02-29 12:00", 3.0, "2024-03-01", "Nomination", "de-1"),
        gas_row("2024-02-29 12:00", 3.0, "2024-03-01", "physical flow", "de-1"),
    ]


def meter_readings():
    regular_readings = [
        (
            f"H{house}",
            "Std",
            at("2012-12-31") + slot * HOUR / 2,
            f" {(slot * house) % 7 + house}.5 ",
        )
        for house in range(1, 8)
        for slot in range(52)
    ]
    cells = ["Null", "", None, "1e3", ".5", "1.", "+1", "\t1", "1\n", "-0.25", "٣", "7"]
    return [
        *regular_readings,
        *(
            ("zero", "ToU", at("2012-12-31") + slot * HOUR / 2, "0")
            for slot in range(50)
        ),
        *(
            ("odd", None, at("2012-10-28 02:17:05.5") + index * HOUR / 3, cell)
            for index, cell in enumerate(cells)
        ),
        ("gaps", "Std", at("2012-03-25 02:30"), "Null"),
        ("gaps", "Std", at("2012-05-01"), "1"),
        ("gaps", "Std", at("2012-05-01"), "1"),
        ("gaps", "std", at("2012-05-01"), "4"),
        ("gaps", "Std", at("2012-07-15"), None),
        ("gaps", "Std", at("2012-10-01"), "3"),
        ("gaps", "Std", at("2012-11-20"), ""),
        ("late", "", at("2013-02-27"), "1"),
        ("exact", "Std", at("2013-01-03 23:00"), "1"),
        ("future", "Std", at("2014-01-01"), "1"),
        ("ancient", "Std", at("1969-12-31 23:59:59.5"), "1"),
        ("untimed", "Std", None, "1"),
        ("untimed", "Std", None, "1"),
        ("", "Std", at("2012-12-28"), "1"),
    ]


def weather_grid():
    interior = 50.099998474121094, 8.300000190734863
    boundary = [(50.0, 6.0), (48.0, 8.0), (52.0, 10.0), (51.0, 7.0), (50.0, 12.0)]
    other_points = [
        (51.25, 7.25),
        (54.5, 8.5),
        (50.0, 11.0),
        (56.0, 15.0),
        (56.0, 12.0),
        (-0.001, -3.0),
        (50.0, 10.5),
    ]
    return [
        weather_row("2021-12-31 23:00", *interior, 1.0),
        weather_row("2023-07-01 12:00", *interior, 1.0, t2m=297.15),
        weather_row("2023-10-01 12:00", *interior, 1.0, t2m=288.15),
        weather_row("2024-03-31 01:00", *interior, 10.0),
        weather_row("2024-03-31 02:00", *interior, 30.0),
        weather_row("2024-03-31 02:00", *interior, 30.0),
        weather_row("2024-03-31 03:00", *interior, 35.0, t2m=None),
        weather_row("2024-03-31 04:00", *interior, 25.0, u10=0.0),
        weather_row("2024-04-01 00:00", *interior, 90.0, u10=9.0),
        weather_row("2024-04-29 00:00", *interior, None, u10=40.0),
        *(
            weather_row("2024-03-31 02:00", *point, 5.0, u10=point[1] / 2)
            for point in boundary + other_points
        ),
        (at("2024-03-31 02:00"), 49.0, 7.0, *[None] * 6),
    ]


def power_series():
    solar = "('Solar', 'Actual Aggregated')"
    pumped_storage = "('Hydro Pumped Storage', 'Actual Consumption')"
    hour = "2024-03-31 02:00"
    french_prices = {
        "01:00": -1.0,
        "02:00": -9.0,
        "02:30": 1.0,
        "03:00": -2.0,
        "04:00": None,
        "05:00": -1.0,
    }
    french_loads = {
        "01:00": 5.0,
        "02:00": 6.0,
        "02:15": 8.0,
        "03:00": 3.0,
        "04:00": None,
        "05:00": 90.0,
    }
    records = [
        ("generation", "DE", solar, hour, 10.0, "2024-04-01"),
        ("generation", "DE", solar, hour, 30.0),
        ("generation", "DE", solar, hour, 30.0),
        ("generation", "DE", "('Solar', 'Actual Consumption')", hour, 1.0),
        ("generation", "DE", " Solar ", hour, None),
        ("generation", "DE", "Fossil Brown coal/Lignite", hour, 70.0),
        ("generation", "DE", pumped_storage, hour, 4.0),
        ("generation", "FR", "Nuclear", hour, 50.0),
        ("generation", "CH", "Other renewable", hour, 5.0),
        ("generation", "CH", "Other", hour, -5.0),
        ("generation", "AT", pumped_storage, hour, 9.0),
        *(
            ("crossborder_flows", *pair.split(), hour, 20.0)
            for pair in ("DE FR", "FR CH", "CH DE", "DE DE", "AT DE")
        ),
        ("crossborder_flows", "FR", "DE", hour, 8.0, "2024-04-01"),
        ("crossborder_flows", "FR", "DE", hour, None),
        ("crossborder_flows", "DE", "PL", "2024-03-31 12:00", 3.0),
        ("per_plant", "DE", "('Süd', 'alt' (2), ', 'Fossil Gas')", hour, None),
        ("per_plant", "DE", "('', '')", hour, 1.0),
        *(
            ("per_plant", "DE", "('', '')", *point)
            for point in (("2024-01-01 00:00", 0.0), ("2024-03-31 01:00", None))
        ),
        ("per_plant", "DE", "(', ')", hour, 1.0),
        ("per_plant", "DE", "no tuple", "2024-03-31 23:00", 1.0),
        ("per_plant", "DE", "no tuple", "2024-04-01 11:30", 1.0),
        ("day_ahead_prices", "CH", "0", hour, -3.5),
        ("day_ahead_prices", "CH", "0", "2024-04-01 00:00", None),
        ("day_ahead_prices", "DE", "0", hour, 0.0),
        *(
            ("day_ahead_prices", "FR", "0", f"2024-03-31 {time}", price)
            for time, price in french_prices.items()
        ),
        *(
            ("day_ahead_prices", "FR", "0", ts, -1.0)
            for ts in ("2024-03-25 23:00", "2024-03-26 00:00")
        ),
        ("generation", "FR", "Wind Onshore", hour, 0.0),
        ("generation", "FR", "Wind Offshore", "2024-03-31 03:00", 4.0),
        *(
            ("load", "FR", "Actual Load", f"2024-03-31 {time}", load)
            for time, load in french_loads.items()
        ),
        ("load", "DE", "Actual Load", "2024-03-15 00:00", 0.0),
        ("load", "DE", "Actual Load", "2024-04-15 00:00", 9.0),
        ("load", "DE", "Actual Load", "2024-04-15 00:15", 9.0),
        ("load", "AT", "Actual Load", "2024-04-15 00:00", 9.0),
        ("load_forecast", "DE", "Forecasted Load", "2024-04-15 00:00", 7.0),
        (
            "load_forecast",
            "DE",
            "Forecasted Load",
            "2024-04-15 00:15",
            5.0,
            "2024-04-01",
        ),
        ("load_forecast", "DE", "Forecasted Load", "2024-04-15 00:15", None),
        *(
            ("wind_and_solar_forecast", "DE", label, hour, 1.0)
            for label in ("Solar", "solar", "ts", "a.b`c", "()")
        ),
        ("odd/name=%", "DE", "x", "2014-12-31 23:00", 1.0),
        ("odd/name=%", "DE", "x", "2024-03-31 13:00", 1.0),
        ("odd/name=%", "DE", "x", "2024-04-20 13:00", 1.0),
        ("007", "DE", "x", "2024-03-31 13:00", 1.0),
    ]
    return [power_row(*record) for record in records]


def auctions():
    cases = [
        ("DE-CH", "Daily", "2023-03-26-02:30:00"),
        ("DE-CH", "Daily", "2023-03-26"),
        ("X-DE-CH", "MONTHLY", "2022-01-01 10:00:00.123456"),
        (None, "Seasonal Non-Standard", "2021-01-01 00:00:00"),
        ("de-ch", "weekly", "2022-12-31 23:59:59"),
        ("de-ch", "Weekly", "2023-01-01"),
        ("AT-CH", "IntraDay", "2023-01-01"),
        *(
            ("DE-CH", "Monthly", text)
            for text in (None, " 2023-01-01", "2023-02-30", "2023-01-01-10:00:00.5")
        ),
        *(
            ("DE-CH", "Daily", text)
            for text in ("2023-01-01T10:00:00", "2023-01-01\n", "2023-1-1")
        ),
    ]
    rows = [
        (f"A{index}", *auction, 1.0, None, index or None)
        for index, auction in enumerate(cases)
    ]
    return rows + rows[:3]


def auction_bids():
    value_pairs = [
        (0, 44640),
        (0, 44640),
        (None, None),
        (None, None),
        (-2, -1441),
        (3, 1439),
    ]
    return [
        (f"A{index}", None, 1, None, 1, *pair)
        for index in range(16)
        for pair in value_pairs
    ]


def registry_updates():
    return [
        (
            1,
            "gas",
            at("2024-04-02"),
            "2024-02-30",
            "",
            None,
            "newest\ntext",
            None,
            "2020-01-01",
            " 2020-01-01",
        ),
        (
            2,
            "gas",
            at("2024-03-02"),
            "2024-01-01",
            "old",
            "old",
            "old",
            "old",
            "2019-01-01",
            "2019-01-01",
        ),
        (
            4,
            "Gas",
            at("2024-03-31 02:30"),
            "2023-05-06",
            "a",
            "b",
            "c",
            "d",
            "2024-03-31 02:30:00",
            "2020-01-01 10:00",
        ),
        (3, "Gas", at("2024-03-31 02:30"), None, "tied", None, None, None, None, None),
        (5, "", at("2024-04-01"), None, None, None, None, None, None, None),
    ]


def market_rates():
    rates = {
        date(2024, 1, 2): 1.0,
        date(2024, 1, 3): None,
        date(2024, 1, 4): 2.0,
        date(2024, 2, 5): 3.0,
    }
    scales = {"USDEUR": 0.9, "PLNEUR": 0.2, "CRUDE": 70}
    return [
        (symbol, day, rate and rate * scale)
        for symbol, scale in scales.items()
        for day, rate in rates.items()
    ]


def area_shapes():
    diamond = [[10.5, 50], [11.5, 49], [12.5, 50], [11.5, 51], [10.5, 50]]
    shapes = [
        ("nuts", None, 3, "DE", multipolygon([box(6, 48, 7.5, 49.5)])),
        ("nuts", "DE111", 3, "DE", multipolygon([box(8, 50, 9, 51)[::-1]])),
        (
            "nuts",
            "DE",
            0,
            "DE",
            multipolygon(
                [box(6, 48, 10, 52), box(7, 51, 7.5, 51.5)], [box(8, 54, 9, 55)[::-1]]
            ),
        ),
        ("nuts", "DE", 0, "DE", multipolygon([box(8, 50, 8.5, 50.5)])),
        ("nuts", "DE111", 3, "DE", multipolygon([box(6, 48, 10, 50.5)])),
        ("nuts", "CZ", 0, "CZ", multipolygon([diamond])),
        ("nuts", None, 0, "AT", multipolygon([box(13, 46, 14, 47)])),
        ("nuts", "XX", None, None, multipolygon([box(-4, -1, -2, 1)])),
        ("postcode", None, None, None, multipolygon([box(6, 48, 10, 52)])),
        ("postcode", "01234", None, "DE", multipolygon([box(8, 50, 13, 57)])),
        ("postcode", "00999", None, "DE", multipolygon([box(7, 49, 9, 52)])),
        ("nordic", None, None, None, multipolygon([box(3, 54, 16, 58)])),
        ("baltic", "ignored", None, None, multipolygon([box(14, 54, 20, 58)])),
    ]
    return [
        (index, *attributes, None, json.dumps(geometry))
        for index, (*attributes, geometry) in enumerate(shapes)
    ]


def tender_csv_files():
    capacity = "DATE_FROM,DATE_TO,TYPE_OF_RESERVES"
    prefix = "2024-03-31,2024-03-31,R"
    demand = f"CZECH_REPUBLIC_BLOCK_CORE_PORTION_[MW], {capacity} ,PRODUCT,"
    demand += "TOTAL_DEMAND_[MW],NOWHERE_COUNTRY_DEMAND_[MW]"
    products = [
        "NEG_02_24",
        "NEG_02_24",
        "NEG_08_04",
        "NEG_04_04",
        "NEG_HT",
        "",
        "N1_00_04",
    ]
    fcr = f"{capacity},PRODUCTNAME,CROSSBORDER_SETTLEMENTCAPACITY_PRICE_[EUR/MW],AT_IMPORT(-)_EXPORT(+)_[MW]"
    frr = f"{capacity},PRODUCT,GERMANY_MIN_CAPACITY_PRICE_[EUR/MW],TOTAL_MARGINAL_CAPACITY_PRICE_[(EUR/MW)/h]"
    energy = "DELIVERY_DATE,TYPE_OF_RESERVES,PRODUCT"
    offer = "OFFERED_CAPACITY_[MW],ALLOCATED_CAPACITY_[MW],COUNTRY,NOTE"
    bids = [
        f"{prefix},POS_00_04,10,5,n.a.,{country},"
        for country in ("Czech_Republic", "nl", "nl", "-", "n.e.", "")
    ]
    energy_bids = [
        f"2020-02-01,R,,{price},{size},0,DE,"
        for size, price in enumerate((-25, 0, 9.99, 10, 10, 99999))
    ]
    return [
        ("reserve_demand", "a/1.csv", "older, and never used"),
        (
            "reserve_demand",
            "a/1.csv",
            BOM
            + lines(demand, *(f'1,{prefix},{p},"2",3' for p in products), end="\r\n"),
        ),
        (
            "reserve_demand",
            "a/2.csv",
            lines(demand, f"-,{prefix},POS_00_04,n.a.", "4,2024-02-30,,R,POS_00_04,,"),
        ),
        (
            "reserve_demand",
            "a/10.csv",
            f"{energy},TOTAL_DEMAND_[MW]\n2024-01-01,R,NEG_017,-0.5",
        ),
        ("reserve_demand", "a/3.csv", lines(demand, f"1,{prefix},POS_00_04,1,1")),
        ("reserve_demand", "a/3.csv", ERROR_PAGE),
        ("reserve_demand", "b c/1.csv", lines(f"{energy},ONLY A HEADER")),
        (
            "reserve_fcr",
            "f/1.csv",
            lines(fcr, f"{prefix},NEGPOS_00_04,12,-3", f"{prefix},NEGPOS_04_08,,0"),
        ),
        (
            "reserve_frr",
            "r/1.csv",
            lines(frr, f"{prefix},NEG_00_12,6,6", f"{prefix},,6,6"),
        ),
        (
            "reserve_frr",
            "r/2.csv",
            lines(
                f"{energy},AUSTRIA_AVERAGE_ENERGY_PRICE_[EUR/MWh]", "2020-01-01,R,,1.5"
            ),
        ),
        (
            "reserve_bid",
            "c/1.csv",
            lines(f"{capacity},PRODUCT,CAPACITY_PRICE_[EUR/MW],{offer}", *bids),
        ),
        (
            "reserve_bid",
            "e/1.csv",
            lines(
                f"{energy},ENERGY_PRICE_[EUR/MWh],{offer}",
                "2022-02-28,R,NEG_047,-,1,0,AT,",
            ),
        ),
        ("reserve_bid", "e/2.csv", ""),
        (
            "reserve_bid",
            "e/2020-02-01_1.csv",
            lines(f"{energy},ENERGY_PRICE_[EUR/MWh],{offer}", *energy_bids),
        ),
        (
            "reserve_bid",
            "e/2024-04-29_2.csv",
            lines(f"{energy},ENERGY_PRICE_[EUR/MWh],{offer}", *energy_bids[:2]),
        ),
    ]


def market_files():
    dst_periods = [
        "01:00;29.10.2023 02:00",
        *["02:00;29.10.2023 03:00"] * 3,
        "03:00;29.10.2023 03:15",
        "04:00;x",
    ]
    market = lines(
        "Datum von;Datum bis;Wind Onshore [MWh];Übrige [MWh]",
        *(f"29.10.2023 {period};1.234,5;1.2" for period in dst_periods),
        "31.03.2024 01:00;31.03.2024 02:00;-1;-",
        "31.03.2024 03:00;31.03.2024 03:00;1",
        "Summe;;9;9",
    )
    times = [
        "2011-03-31 21:45",
        "2011-03-31 22:00",
        "2024-03-31 23:45",
        "2024-04-01 00:00",
        "2024-04-30 00:00",
        "x",
    ]
    balance_tables = ("prognose_wind", "rz_saldo", "redispatch", "other")
    balance = lines(
        "von;bis;Netz Süd (MW)",
        *(f"{time} UTC;{time} UTC;1.000,5" for time in times * 2),
    )
    report = lines(
        "# Data type(PR);Product;Type;Price",
        "# Data type(AL);Lines",
        "",
        'PR; "A ;C;1.000,25;extra',
        "PR;B",
        "OT;no comment",
        "ST;2024-01-01",
        "# Data type(ST);Trading Date",
        "AL;4",
        end="\r\n",
    )
    header = "Date,Market Area Buy,Market Area Sell,Hour from,{} (MW),Price (EUR),Trade ID,Time Stamp"
    trade_fields = [
        "2,-5,7",
        "2,-5,7",
        "2.0,-5,7",
        "1,9,8",
        "1,8,8",
        "0,99,9",
        "1,1,",
        "x,1,99999999999",
    ]
    trades = [
        f"2024-03-31,DE,,3,{fields},2024-03-31 02:30:00" for fields in trade_fields
    ]
    folder = "trade_data/power/de/spot/csv/2024"
    return [
        ("market_data", "generation/north/1.csv", BOM + market),
        ("market_data", "generation/north/2.csv", market),
        ("market_data", "prices/south/1.csv", market),
        *(("system_balance", f"{name}/1.csv", balance) for name in balance_tables),
        ("exchange_report", "market_data/power/de/spot/csv/2024/1/a.csv", BOM + report),
        (
            "exchange_report",
            "market_data/gas/spot/csv/2024/1/a.csv",
            lines("# Data type(IL);Index;index", "IL;1;2"),
        ),
        ("exchange_report", "market_data/gas/spot/csv/ARCHIVE/1/a.csv", report),
        (
            "exchange_trade",
            f"{folder}/1/intraday_transactions.csv",
            lines('a "', header.format("Volume"), *trades),
        ),
        (
            "exchange_trade",
            f"{folder}/2/intraday_transactions.csv",
            lines("", header.format("Quantity"), trades[0]),
        ),
        (
            "exchange_trade",
            f"{folder}/Archive/intraday_transactions.csv",
            lines("", header.format("Volume"), *trades),
        ),
        ("exchange_trade", f"{folder}/1/auction.csv", lines("", "other", "1")),
    ]


def typology_csv():
    def make_row(method="", age="", variant="", value=""):
        labels = [method, "b", method and "EFH", "t", "1", age, variant, "h"]
        return ";".join(["x"] + [""] * 50 + labels + [value] * 16)

    variants = [
        make_row(variant="001"),
        make_row("x Standard", "... - 1859", "012", "1.5"),
        make_row(value="k. A."),
    ]
    variants += [
        make_row("korrigiert", "1860 ... 1921", "023"),
        make_row("Kurz", "2015 - ...", value="2"),
    ]
    return lines(*["note;;"] * 14, *variants)


def other_text_files():
    appliance_header = "Time,Unix,Aggregate," + ",".join(
        f"Appliance{index}" for index in range(1, 10)
    )
    log = [
        f"2014-{month:02}-01 00:00:00,1,{300 + month % 2 * 900},{month % 2},,,,,,,,x"
        for month in range(1, 13)
    ]
    log += [
        "2014-12-01 00:00:00,1,5000,1,0,0,0,0,0,0,0,0",
        "2014-02-30 00:00:00,1,1,1",
        "2014-06-02 00:00:00,1,,1",
    ]
    profile = lines(
        "# a; b",
        "#",
        "YYYYMMDD;hhmmss;unixtimestamp;Q_H;q_h;",
        *["20211031;020000;1635642000;1.5;-;"] * 2,
    )
    heat = [
        "2022-10-30T00:00:00Z,2022-10-30T02:00:00+0200,1,",
        "2022-10-30T01:00:00Z,2022-10-29T21:30:00-0330,n/a,2",
    ]
    plants = [
        "name,company,city,country,capacity,energy_source,lat,lon,eic_code,comment",
        '"A, ""the"" first"," B\r\nC ",c,DE,n.a.,Gas,50.1,8.1,E1,"x\ny"',
        '5" pipe,,c,DE,1,Gas,50.2,8.2,E1,',
        "no code,,c,DE,1,Gas,50.3,8.3,,",
        "no place,,c,DE,1,Gas,-,9,E2,",
    ]
    capacities = [
        '"Other, mixed",s,2019,DE,1.5,"a\nb"',
        '"Other, mixed",s,2019,DE,1.5,',
        ",s,,,-,",
        "Total,s,x,DE,2,",
    ]
    sector = [
        "Label,2015 , 2016,2017,,Note",
        "Heat,1,,,,x",
        "heat,n/a,,,,x",
        "Heat,9,9,,,x",
        ",5,,,,",
        "year,3,,,,",
    ]
    two_label_rows = ["A,B,2015", "Gas,,1", ",Gas,2", "Gas,Éte,3", ",,4"]
    footprint = [
        box(323521.8, 5540383.5, 323547.8, 5540390.5),
        box(323522, 5540384, 323524, 5540386),
    ]
    geometries = [
        multipolygon(footprint),
        multipolygon(footprint, [box(500000, 5700000, 500001, 5700001)[::-1]]),
        None,
    ]
    features = [
        {
            "type": "Feature",
            "properties": {"building_id": "B", "usage": None, "heat_kwh": heat},
            "geometry": geometry,
        }
        for geometry in geometries
        for heat in (100, 100, None)
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=1
    )
    return [
        ("appliance_load", "House_1.csv", lines(appliance_header, *log)),
        ("appliance_load", "House_2.csv", lines(appliance_header, log[0])),
        ("synthetic_profile", "heat/old.house.dat", profile),
        (
            "capacity_factor",
            "wind/1.csv",
            lines(
                "time,DE_ON,DE_X_ON,DE_OFF,NOTE", *["1990-03-25 02:00:00,1,2,,x"] * 2
            ),
        ),
        ("capacity_factor", "wind/2.csv", lines("time,AT_ON", "never,0.5")),
        (
            "capacity_factor",
            "solar/1.csv",
            lines("time,DE,de,AT,ZZ,ALL,TS", "1990-01-01 00:00:00,1,2,3,4,5,6"),
        ),
        ("capacity_factor", "solar/2.csv", "time,CZ"),
        (
            "heat_profile",
            "1.csv",
            lines("utc_timestamp,cet_cest_timestamp,DE_COP_a_b,DE_cop_a_b", *heat),
        ),
        (
            "heat_profile",
            "2.csv",
            lines("utc_timestamp,cet_cest_timestamp,AT_x,DE_COP_a_b", *heat),
        ),
        ("plant_list", "1.csv", lines(*plants, end="\r\n")),
        (
            "national_capacity",
            "1.csv",
            lines("technology,source,year,country,capacity,comment", *capacities),
        ),
        (
            "postcode_list",
            "1.csv",
            lines("NUTS3;CODE", "'DE111';'01000'", "'DE111';'02000'", "'';'03000'"),
        ),
        (
            "postcode_list",
            "2.csv",
            lines("NUTS3;CODE", "'DE111';'01000'", "'FR1';'01000'", "'DE9';'04000'"),
        ),
        (
            "postcode_list",
            "3.csv",
            lines("NUTS3;CODE", "'DE8';'05000'", "'DE8';'06000'", "'DE7';'07000'"),
        ),
        ("sector_balance", "DE/P-1_Power_Gen_DE/Cap.csv", lines(*sector)),
        ("sector_balance", "DE/P-1_Power_Gen_DE/cover.csv", lines(*sector)),
        ("sector_balance", "DE/P-1_Power_Gen_DE/Notes.csv", lines("Label,Note", "a,b")),
        (
            "sector_balance",
            "AT/P-1_EnergyBalance_AT/FC_IND.csv",
            lines(*two_label_rows),
        ),
        ("building_typology", "1.csv", typology_csv()),
        ("heat_density", "1.geojson", collection),
        ("heat_density", "2.geojson", collection[:-2]),
        (
            "heat_density",
            "3.geojson",
            BOM + '{"features": [' + json.dumps(features[0]) + "]}",
        ),
    ]


def register_shard(*records):
    fields = (
        "".join(f"<{name}>{text}</{name}>" for name, text in record.items())
        for record in records
    )
    body = "".join(f"\n<Record>{record}</Record>" for record in fields)
    return f'{BOM}<?xml version="1.0" encoding="UTF-16"?><Root>{body}</Root>'.encode(
        "utf-16-le"
    )


def binary_files():
    def make_profiles(*sites):
        header = "\t".join(["id", *(f"time{step}" for step in range(35136)), ""])
        return lines(
            header,
            *("\t".join([site, *(cells * 35136)[:35136], ""]) for site, cells in sites),
        )

    def unit(number, lon="8.5", kw="5", **extra):
        return {
            "EinheitMastrNummer": number,
            "Laengengrad": lon,
            "Breitengrad": "50.2",
            "Bruttoleistung": kw,
            **extra,
        }

    def make_solar_csv(*rows):
        return lines("Tagesübersicht", "", "x", 'a "', *rows, end="\r\n").encode(
            "latin-1"
        )

    industrial_files = {
        "load_profiles_tabsep.csv": make_profiles(
            ("1", ["1.5", "", "9", "9", "4"]), ("2", ["n.a."]), ("3", ["0"])
        ),
        "hlt_profiles_tabsep.csv": make_profiles(("1", ["0", "1", "0", "0", "1"])),
        "master_data_tabsep.csv": lines(
            "ID\tZip_Code\tSector\tGrid_Level",
            "1\t01234\tpaper\t5",
            "2\t\t\t4",
            "9\t\tx\t4",
        ),
    }
    midnight = [
        "2016/10/29,23:59:58,50.06",
        "2016/10/29,23:59:59,Frequ,50.08",
        "2016/10/30,00:00:00,50.051",
    ]
    later = [
        f"2016/10/30,{rest}"
        for rest in ("00:00:01,49.9", "00:00:02,49.9", "00:00:02,49.95", "2A:00:00,49")
    ]
    frequency_zip = make_zip(
        {
            "d/": "",
            "d/1.csv": lines(*midnight, "", end="\r\n"),
            "d/2.txt": "\n".join(later),
        }
    )
    single_csv = lines(
        "30.10.2016 00:00:03;49,9",
        "30.10.2016 00:00:04;",
        "30.10.2016 00:00:05;49,8",
        "x;50,05",
    )
    dates = {
        "DatumA": "2024-03-31T02:30:00.1234567",
        "DatumB": "2023-02-30",
        "DatumC": "",
        "Startdatum": "2020-01-01",
    }
    register_files = {
        "EinheitenSolar_1.xml": register_shard(
            unit("U1", **dates), unit("U1", kw="7"), unit(""), unit("U2", "8", "-")
        ),
        "EinheitenSolar_2.xml": register_shard(
            unit("U3", DatumEndgueltigeStilllegung="2020-01-01"), {"LAND": "007"}
        ),
        "EinheitenWind.xml": register_shard(
            unit("U1", "30", "", DatumEndgueltigeStilllegung="", EegMaStRNummer="E")
        ),
        "Other.xml": register_shard(
            {"Name": " A &amp; &#66; ", "name": "b", "geoCode": ""}
        ),
        "notes.txt": "no shard",
    }
    feedin = '"31.03.2024 02:30","1.000,5","---"'
    chargers = [
        *["Erläuterung;;"] * 10,
        "Ladeeinrichtungs-ID;Betreiber;Punkte;Nennleistung [kW];Datum;Postleitzahl;Ort;Breitengrad;Längengrad",
        *['1;" Süd; ""Laden""\r\nFiliale ";2;1.200;29.02.2020;01234;Köln;50,5;-7,25']
        * 2,
        "x;;k. A.;3.7;30.02.2020;;;;",
        "2;;1;11;31.12.2019;;;50,4;8,5",
        "2;;;22;01.01.2020;;;50,4;8,5",
        "3;;;;;;;49;7",
    ]
    return [
        ("industrial_load", "1.zip", make_zip(industrial_files)),
        ("industrial_load", "2.zip", make_zip(industrial_files)[:500]),
        ("grid_frequency", "1.zip", frequency_zip),
        (
            "grid_frequency",
            "2.zip",
            make_zip({"folder/": "", "folder/only.csv": single_csv}),
        ),
        ("grid_frequency", "3.zip", frequency_zip[:-30]),
        ("grid_frequency", "4.zip", ERROR_PAGE.encode()),
        ("unit_register", "1.zip", make_zip(register_files)),
        ("unit_register", "2.zip", b""),
        (
            "solar_feedin",
            "U1/1.csv",
            make_solar_csv('"Zeit","Ost, groß","Süd"', feedin, feedin),
        ),
        (
            "solar_feedin",
            "U1/2.csv",
            make_solar_csv('"Zeit","Süd"', '"01.04.2024 06:00","1"'),
        ),
        (
            "solar_feedin",
            "U2/1.csv",
            make_solar_csv('"Zeit","A","B"', '"01.04.2024 06:00","",""'),
        ),
        ("solar_feedin", "U2/2.csv", make_solar_csv('"Zeit","A","B"')),
        ("charger_register", "1.csv", lines(*chargers, end="\r\n").encode("latin-1")),
        ("charger_register", "2.csv", ERROR_PAGE.encode()),
    ]


def meter_response(consumption, temperature):
    start_ms = 1711846800000
    series = [
        [[start_ms + 3600000 * hour, value] for hour, value in pairs]
        for pairs in (consumption, temperature)
    ]
    return {"result": {"series": [{"data": pairs} for pairs in series]}}


def json_responses():
    def curve(model, speeds, powers):
        return {
            "data": {"labels": speeds, "datasets": [{"label": model, "data": powers}]}
        }

    def node(name, *children, **metrics):
        return {
            "name": name,
            "code": "C",
            "gasDayStart": "2024-03-31",
            "status": "E",
            "children": children,
            **metrics,
        }

    quotes = [
        ("01-06", 4),
        ("01-02", 1),
        ("01-02", 9),
        ("02-30", 7),
        ("01-03", None),
        ("02-05", 2),
        ("06-01", 5),
    ]
    quotes += [("01-01", 3), ("02-01", 6)]
    prices = [
        {
            "date": f"2024-{day}T00:00:00Z",
            "price": price,
            "pscmi1_pln_per_gj": price,
            "pscmi1_pln_per_t": 20,
        }
        for day, price in quotes
    ]
    old_prices = [
        {**prices[0], "date": f"{day}T00:00:00Z"}
        for day in ("2019-12-15", "2020-01-01", "2022-03-15")
    ]
    uneven_speeds = [1, 2, 2.5, 3, 4, 5, 6, 7.25, 9]
    devices = [{"device_id": device_id, "lat": 1, "lon": 2} for device_id in range(4)]
    overlapping = [(0, 50), (1, 6), (2, 7), (9, 1)]
    operator_keys = [f"N{index * 37 % 101}" for index in range(100)]
    chain = [
        {"fromOperatorKey": src, "toOperatorKey": dst}
        for src, dst in pairwise(operator_keys)
    ]
    isolated = [
        {"fromOperatorKey": "ä", "toOperatorKey": "Z"},
        {"fromOperatorKey": "L", "toOperatorKey": "L"},
        {},
    ]
    isolated += [
        {
            "fromOperatorKey": "",
            "toOperatorKey": "alone",
            "pointKey": None,
            "pointTpMapX": " 1 ",
        }
    ]
    isolated += [{"pointKey": "P", "pointTpMapX": "-1.5", "pointTpMapY": "2"}]
    site = node("site", node("too deep"), injection="-", sendOut="-1.5")
    tree = node(
        "EU",
        node("DE", node("firm", site, site), node("empty")),
        {"name": "AT", "gasDayStart": "2024-02-30"},
    )
    temperatures = [(0, 5.0), (1, None), (2, 20.0), (3, 1.0), (0, 99.0)]
    payloads = [
        *(
            (feed, "recent", prices)
            for feed in ("gas_price", "coal_price", "carbon_price")
        ),
        *(
            (feed, "old", old_prices)
            for feed in ("gas_price", "coal_price", "carbon_price")
        ),
        *((feed, "long", old_prices + prices) for feed in ("gas_price", "coal_price")),
        ("carbon_price", "none", []),
        (
            "gas_reference",
            "Interconnections/1",
            {"meta": {"count": 1}, "Interconnections": chain},
        ),
        (
            "gas_reference",
            "Interconnections/2",
            {"Interconnections": isolated + isolated},
        ),
        (
            "gas_reference",
            "operators/1",
            {"operators": [{"operatorKey": "A", "operatorLabel": 'ü "x"'}]},
        ),
        ("gas_reference", "operators/2", {"operators": []}),
        ("gas_storage", "lng/1/2024-03-31", {"data": [tree, node("bare root")]}),
        ("turbine_curve", "10", curve("M", [3, 4, 5], [1, 1, 1])),
        (
            "turbine_curve",
            "9",
            curve("M", uneven_speeds, [None, 0, None, 0, None, 90, 99, 99, None]),
        ),
        ("turbine_curve", "11", curve("few", [4, 4.5, 5, 30], [10, None, 20, -1])),
        ("turbine_curve", "12", curve("four", [1, 2, 3, 4, 5], [1, 8, None, 64, 125])),
        ("turbine_curve", "13", curve("one", [4, 5], [None, 7])),
        ("turbine_curve", "14", curve("none", [4, 5], [None, None])),
        (
            "grid_fee",
            "01000",
            {
                "prices": {
                    "working_price_grid": {"value_vat": 1},
                    "power_price_grid": None,
                }
            },
        ),
        ("grid_fee", "04000", {}),
        ("grid_fee", "06000", {"prices": {}}),
        ("station_list", "b", {"station_list": {"summaries": devices}}),
        (
            "station_list",
            "a",
            {
                "station_list": {
                    "summaries": [{"device_id": 1, "lat": None, "lon": 3.5}]
                }
            },
        ),
        (
            "building_meter",
            "B/strom/2024-03-31",
            meter_response([(0, 1), (0, 2), (1, None), (2, 3), (3, 4)], temperatures),
        ),
        (
            "building_meter",
            "B/waerme/2024-03-31",
            meter_response(overlapping, [*temperatures[:2], (2, 21)]),
        ),
        ("building_meter", "B/wasser/2024-03-31", meter_response([], temperatures)),
        (
            "building_meter",
            "B/waerme/2024-04-01",
            meter_response([(0, 9), (2, 8), (3, None)], temperatures),
        ),
        (
            "building_meter",
            "C/waerme/2024-04-01",
            meter_response([(0, 9), (1, 8)], [(0, 16), (1, 17)]),
        ),
    ]
    complete = [(feed, key, json.dumps(payload)) for feed, key, payload in payloads]
    truncated = [(feed, f"{key}0", text[:-1]) for feed, key, text in complete]
    return complete + truncated + [("grid_fee", "05000", '{"prices": {}')]


def html_responses():
    def row(*cells):
        return (
            "<tr>"
            + "".join(f'<td class="c"> {cell} </td>' for cell in cells)
            + "</tr>\n"
        )

    ranges = [
        ("2,5-5 MW", "&lt;10 %"),
        ("bis 5&nbsp;MW", "10 - 20,5%"),
        ("größer 1.000", "bis 5"),
        ("7", "45,5 %"),
    ]
    ranges += [("unbegrenzt", "größer 5"), ("", "-")]
    company = '<a href="/x">W&auml;rme &amp;amp; Co&apos;s</a>'
    rows = [
        row(
            "",
            company,
            "1,5",
            "-",
            "",
            "30.02.2023",
            size,
            "1.200",
            "5 %",
            share,
            "",
            "0,7",
        )
        for size, share in ranges
    ]
    table = f"<h1>Preise</h1><table><thead><tr><th>a</th></tr></thead>{row('short')}{''.join(rows)}</table>"
    tariff = "<h4>Preis (Festgelegt von A)</h4>\r\nPreis (Festgelegt von B &amp; C (Süd) )\n\n"
    tariff += "<b>0,49</b>&nbsp;&euro;/kWh\n"
    tariff += "ab 0,10 €/kWh\n 2 €/Std. \n0,05\N{NO-BREAK SPACE}€/Min.\nfrei €/Std."
    index_page = (
        '<a href="https://files.example/export_2.zip"></a><a href="https://files.example/export_1.zip"></a>'
        '<a href="login.php?p=;a_;"></a><a href="login.php?p=;ABC;"></a><a href="login.php?p=;a_;"></a>'
        '<select class="not-chosen-select"><option value="no"></select>'
        '<select id="t" class="chosen-select wide">\n<option value="">-<option selected value="7">x</option></select>'
        '<select class="chosen-select"><option value="later"></select>'
    )
    entries = [("2024-01-03", "80.5"), ("2024-01-03", "1"), ("2024-13-01", "1")]
    entries += [("2024-01-04", ""), ("2024-03-01", "2")]
    basket = (
        "<Basket>"
        + "".join(f'<BasketList data="{day}" val="{price}"/>' for day, price in entries)
        + "</Basket>"
    )
    return [
        ("heat_price", "1", f"{table}<table>{rows[0]}</table>"),
        ("heat_price", "2", "<p>no table</p>"),
        ("heat_price", "3", ERROR_PAGE),
        ("station_price", "1", tariff),
        ("station_price", "2", ERROR_PAGE),
        ("station_price", "3", "<div>\n</div>"),
        ("station_price", "77", tariff),
        ("index_page", "1", index_page),
        ("index_page", "2", "<html></html>"),
        ("oil_price", "whole", basket),
        (
            "oil_price",
            "single",
            '<Basket><BasketList data="2020-01-01" val="1"/></Basket>',
        ),
        ("oil_price", "cut", basket[:-3]),
    ]


def grib_message(
    parameter,
    bitmap=b"",
    scanning=0,
    south_pole=b"",
    packing=0,
    level=(1, 0),
    step=7,
    west=-500,
    unit=-1,
):
    """Build a GRIB1 message for a grid of two latitudes (51 and 50 degrees north) by three longitudes.

    The six values are (-118.625 + n * 2 ** unit) / 10 for n = 0..5, packed in 12 bits each. The valid time is
    ``step`` hours after 2000-12-31 18:00. Longitudes start at ``west``, in millidegrees.
    """

    def section(content):
        return (len(content) + 3).to_bytes(3) + content

    def pack_signed(value, length):
        return (abs(value) + (value < 0) * 2 ** (8 * length - 1)).to_bytes(length)

    product = bytes(
        [128, 98, 0, 255, 0xC0 if bitmap else 0x80, parameter]
    ) + struct.pack(">BH", *level)
    product += bytes([100, 12, 31, 18, 0, 1, 0, step, 4, 0, 0, 0, 20, 0, 0, 1])
    corners = (
        pack_signed(51_000, 3)
        + pack_signed(west, 3)
        + b"\x80"
        + pack_signed(50_000, 3)
        + pack_signed(west + 1000, 3)
    )
    grid = struct.pack(">BBBHH", 0, 255, 10 if south_pole else 0, 3, 2) + corners
    grid += struct.pack(">HHB4x", 500, 1000, scanning)
    data = (
        bytes([packing])
        + pack_signed(unit, 2)
        + bytes.fromhex("c276a000 0c 000001 002003 004005")
    )
    body = (
        section(product)
        + section(grid + south_pole)
        + (bitmap and section(bytes(3) + bitmap))
        + section(data)
    )
    return b"GRIB" + (len(body) + 12).to_bytes(3) + b"\x01" + body + b"7777"


def grib_hour(step, unit, bitmap=b""):
    """Build one hour of GRIB messages for the five main variables and one unlisted variable.

    The grid has points inside, outside and on region boundaries.
    """
    parameters = (165, 166, 167, 176, 228, 134)
    return b"".join(
        grib_message(parameter, bitmap, step=step, west=9000, unit=unit)
        for parameter in parameters
    )


def grib_files():
    return [
        (
            "grib_bundle",
            "bundle/a.zip",
            make_zip(
                {"data.grib": grib_hour(6, 0) + grib_hour(7, 1), "x": grib_hour(9, 9)}
            ),
        ),
        (
            "grib_bundle",
            "bundle/b.zip",
            grib_hour(7, 2, bitmap=bytes([0b10111100, 0])) + 2 * grib_hour(80, 3),
        ),
        ("grib_bundle", "bundle/failed.zip", grib_hour(8, 4)),
        ("grib_bundle", "bundle/failed.zip", ERROR_PAGE.encode()),
        (
            "grib_series",
            "t/a.grb.bz2",
            bz2.compress(grib_message(167, level=(105, 2), west=9000)),
        ),
        ("grib_series", "t/cut.grb.bz2", bz2.compress(grib_hour(9, 0))[:-9]),
        ("grib_series", "t/empty.grb.bz2", b""),
    ]


def master_data():
    coords = {
        "B": (50.4, 8.4),
        "no meter": (48.5, 6.5),
        "swapped": (8.4, 50.4),
        "nowhere": (None, 8.0),
        "DE": (51, 9),
    }
    time_zones = {"DE": None, "FR": "America/New_York", "no series": "UTC"}
    return [
        *(
            ("building", code, "1", *point, "", None, "01234", "Town", *[None] * 3)
            for code, point in coords.items()
        ),
        *(
            ("area", code, *[None] * 7, f"10Y{code}", code.lower(), tz)
            for code, tz in time_zones.items()
        ),
    ]


def unit_capacities():
    initial_ts = at("2024-05-01")
    revised_ts = at("2024-05-02")
    return [
        ("DE", 2023, "dropped", "A", "Gas", 110.0, 5.0, initial_ts),
        ("DE", 2023, "revised", "B", "Gas", 110.0, 5.0, initial_ts),
        *2 * [("DE", 2023, "revised", None, None, None, None, revised_ts)],
        ("DE", 2024, "dropped", "A", "Gas", 110.0, 5.0, initial_ts),
        ("FR", 2023, "revised", "C", "Solar", 20.0, 1.0, initial_ts),
    ]


def parking_counts():
    counts = [("09:00", 4), ("09:00", 4), ("09:59", -1), ("10:00", None)]
    return [("aachen-a", at(f"2024-03-31 {time}"), free) for time, free in counts] + [
        ("bonn-b", None, 1)
    ]


def edge_case_tables():
    builders = (
        gas_flows,
        meter_readings,
        weather_grid,
        power_series,
        auctions,
        auction_bids,
        registry_updates,
    )
    builders += (grib_files, master_data, unit_capacities, parking_counts)
    return {
        **{
            build.__name__: build()
            for build in (*builders, market_rates, area_shapes, binary_files)
        },
        "text_files": tender_csv_files() + market_files() + other_text_files(),
        "api_responses": json_responses() + html_responses(),
    }

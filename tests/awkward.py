"""Small synthetic input tables that cover many edge cases."""

import datetime as dt
import random
from decimal import Decimal
from itertools import accumulate, cycle

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import month_end

MONEY = pa.decimal128(12, 2)
INSTANT = pa.timestamp("us", "UTC")
TYPES = {
    **dict.fromkeys(
        ["region_id", "parent_id", "metro_id", "file_id", "update_id", "event_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["date", "released_on", "start_date"], pa.date32()),
    **dict.fromkeys(["home_value", "rent_value", "amount"], MONEY),
    **dict.fromkeys(["landed_at", "published_at", "received_at"], INSTANT),
    "size_rank": pa.int32(),
}
ID_COLUMNS = ["region_id", "size_rank", "region_name", "region_type", "state_name"]

HUGE_ID = 2**63 - 1
REGIONS = [*range(1, 25), -7, HUGE_ID]
STATES = ["AA", "AA", "AA", "aa", "AA ", "", "B/=%", "ÅÅÅ"]
NAMES = [
    "Plain",
    'Old "Town", AA',
    "  padded  ",
    "00501",
    "",
    None,
    "湖 🏠",
    "x" * 255,
    "🏠" * 256,
    "two\nlines",
    "crlf\r\nand\rcr",
    "back\\slash\\",
    '\\"',
    '"',
    "#hash",
    "NA",
    "null",
    " ",
    "\ttab",
]
CELLS = [
    *[
        "100",
        "250000.125",
        " 12.5 ",
        "+7",
        "-3.005",
        "0",
        "-0.001",
        ".5",
        "5.",
        "1e3",
        "1.5E-2",
        "007",
        "0.005",
    ],
    *[
        "9999999999.994",
        "9999999999.995",
        "-12345678901",
        "1e400",
        "1e-400",
        "0." + "3" * 60,
    ],
    *[None, "", "  ", "NA", " n/a ", "NaN", "NULL"],
    *[
        "abc",
        "1,250.00",
        "inf",
        "120d",
        "1f",
        "0x1A",
        "1_000",
        "\t5",
        "5\n",
        "1e",
        ".",
        "-",
        "1 2",
        "١٢",
    ],
]
# Months 0 to 131 are January 2014 to December 2024.
MONTHS = range(132)


def write_tables(output_dir, empty=False):
    rng = random.Random(7)
    tables = {
        "home_wide": _make_wide_panel(["metro", "county_name"], range(1, 16), CELLS),
        "rent_wide": _make_wide_panel(
            ["metro"], range(3, 9), CELLS[1:], empty_last_column=True
        ),
        "home_history": _history("home_value", _make_home_series(rng), rng),
        "rent_history": _history("rent_value", _make_rent_series(rng), rng),
        "tier_history": _make_tiers(rng),
        "landed_files": _make_landed_files(),
        "value_updates": _make_updates(rng),
        "region_directory": _make_directory(),
        "market_events": _make_events(),
        "release_archive": _make_releases(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_table(columns, rows):
    schema = pa.schema([(name, TYPES.get(name, pa.string())) for name in columns])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _cents_to_decimal(cents):
    return None if cents is None else Decimal(round(cents)).scaleb(-2)


def _state(region):
    return "AA" if region is None or region <= 16 else STATES[region % len(STATES)]


def _make_wide_panel(extra_id_columns, months, cells, empty_last_column=False):
    cells, states = cycle(cells), cycle([*STATES, None])
    headers = [f"m_{month_end(2024, month):%Y_%m_%d}" for month in months]
    rows = []
    for region, name in zip([1, 1, None, None, *REGIONS], cycle(NAMES)):
        values = [next(cells) for _ in headers]
        if empty_last_column:
            values[-1] = None
        rows.append(
            [
                region,
                region and region % 5,
                name,
                "zip",
                next(states),
                *[name] * len(extra_id_columns),
                *values,
            ]
        )
    return _make_table(
        [*ID_COLUMNS, *extra_id_columns, *headers],
        [*rows, rows[0], [None] * len(rows[0])],
    )


def _random_walk(start, growth_rates, rng, noise_stddev):
    factors = [1 + rate + rng.gauss(0, noise_stddev) for rate in growth_rates]
    return dict(
        zip(
            MONTHS,
            accumulate(factors, lambda value, factor: value * factor, initial=start),
        )
    )


def _make_home_series(rng):
    market_trends = [
        [0.012 * (-1) ** (month // 26) + rng.gauss(0, 0.01) for month in MONTHS]
        for _ in range(2)
    ]
    series = {
        region: _random_walk(
            2e7, market_trends[region % 2], rng, rng.uniform(0.001, 0.005)
        )
        for region in REGIONS
    }
    series[3] = dict.fromkeys(MONTHS, 30_000_000)
    series[4] = {month: 3 * round(cents) for month, cents in series[6].items()}
    # Boundary values for the growth (2%), decline (5%) and spike (1.5x) thresholds.
    levels = [
        100_000,
        102_000,
        99_960,
        96_900,
        102_000,
        102_000,
        96_901,
        102_000,
        102_000,
        51_000,
        51_000,
    ]
    series[5] = {month: levels[month // 12] for month in MONTHS} | {
        54: 153_000,
        66: 153_001,
        90: 50_999,
    }
    # Growth rates that differ but are indistinguishable in double precision.
    series[7] = {month: 999_999_999_990 + month // 12 - 1 for month in MONTHS}
    series[8] = {month: 999_999_999_990 + month // 12 - 2 for month in MONTHS}
    series[9] = {
        month: cents
        for month, cents in series[9].items()
        if not (20 <= month < 32 or 50 <= month < 63)
    }
    series[10] = {
        month: cents for month, cents in series[10].items() if rng.random() > 0.2
    }
    series[11] = {month: series[11][min(month, 60)] for month in MONTHS}
    series[12] = {month: series[12][month] for month in range(70, 132)}
    series[13] = {119: 5_000_000}
    series[14][40] *= 10
    series[None] = _random_walk(1e7, market_trends[0], rng, 0.01)
    return series


def _make_rent_series(rng):
    series = {
        region: _random_walk(120_000, [0.002] * 132, rng, 0.004)
        for region in [*REGIONS[::2], 2, 99, None]
    }
    series[3] = dict.fromkeys(MONTHS, 110_000)
    series[7] = {month: 999_999_999_980 + month // 12 for month in MONTHS}
    series[2] = {
        month: cents
        for month, cents in series[2].items()
        if month % 9 < 4 and month < 120
    }
    return series


def _history(value_column, series, rng):
    rows = []
    for region, values in series.items():
        id_values = [
            region,
            1,
            NAMES[(region or 0) % len(NAMES)],
            "zip",
            _state(region),
        ]
        rows += [
            [*id_values, month_end(2014, month + 1), _cents_to_decimal(cents)]
            for month, cents in values.items()
        ]
    for row in rng.sample([row for row in rows if row[0] in (1, 2, 15, 21, None)], 150):
        col_idx = rng.randrange(len(row))
        replacement = [
            15,
            -1,
            rng.choice(NAMES),
            "t" * 51,
            rng.choice(STATES),
            row[5].replace(day=1),
            -row[6],
        ][col_idx]
        rows.append(
            [
                *row[:col_idx],
                rng.choice([None, row[col_idx], replacement]),
                *row[col_idx + 1 :],
            ]
        )
    hot_key_row = rows[30]
    rows += [hot_key_row] * 30 + [
        [*hot_key_row[:6], _cents_to_decimal(cents)] for cents in range(-2, 12)
    ]
    rng.shuffle(rows)
    return _make_table([*ID_COLUMNS, "date", value_column], rows)


def _make_tiers(rng):
    rows = []
    for region in [*range(1, 15), 99, None]:
        for tier_variants, start in (
            (["top", " Top ", "TOP"], 5e7),
            (["bottom", "Bottom "], 1e7),
        ):
            values = (
                _random_walk(start, [0.003] * 40, rng, 0.01)
                if region != 3
                else dict.fromkeys(range(40), start)
            )
            for month, cents in values.items():
                tier = rng.choice(tier_variants * 15 + ["unrated", "\ttop", None])
                rows.append(
                    [
                        region,
                        _state(region),
                        tier,
                        month_end(2020, month + 1),
                        _cents_to_decimal(cents),
                    ]
                )
    rows += [
        [*row[:4], rng.choice([None, row[4], -row[4], row[4] * 9])]
        for row in rng.sample(rows[300:], 40)
    ]
    return _make_table(["region_id", "state_name", "tier", "date", "home_value"], rows)


def _make_landed_files():
    def quote_field(text):
        return '"' + (text or "").replace('"', '""') + '"'

    names = cycle(name for name in NAMES if "\n" not in (name or ""))
    cells = [cell for cell in CELLS if "\n" not in (cell or "")]
    header = "RegionID,SizeRank,RegionName,RegionType,StateName,2025-01-31"
    base_csv = f"{header},2025-02-28\n1,0,Alpha,zip,AA,100,101\n2,1,Beta,city,BB,200,\n"
    csv_texts = [
        "",
        "\ufeff\r\n\n",
        header,
        "RegionID,2025-13-01\n",
        base_csv,
        base_csv,
        base_csv.replace("100", "90").replace("200,", ",7"),
        "\ufeff\n" + base_csv.replace("\n", "\r\n\r\n"),
        header
        + "".join(
            f"\n{n},{n},{quote_field(next(names))},zip,AA,{quote_field(cell)}"
            for n, cell in enumerate(cells)
        ),
        f"{header}\n1,1,Short\n1,1,Long,zip,AA,5,6\n1,1,Trailing,zip,AA,5,\n,,,,,8\n \n3,3,A,zip,,9\n3,3,A,zip,,9.5",
        f"{header}\n-1,+1,A,zip,AA,1\n 1,1.0,A,zip,AA,2\n{HUGE_ID},{2**31 - 1},A,zip,AA,3\n{2**63},{2**31},A,zip,AA,4",
        '2025-01,"RegionID",2025/02/28,RegionID,20250331,4/30/2025,05/31/2025,2025,"a,""b"""\n1,1,2,9,3,4,5,6,x',
        "RegionID,RegionID,2025-01-31,2025-01-31\n,5,1,2\n1,5,3,4",
        'RegionID,Metro,Area-Code,Jan 2020,FEB 2020,mar 2020\n1,"M, AA",020,1,2,3\n2,,"",4,NA,x',
        "RegionID,Jan 2020,2020-02\n1,1,2",
        "RegionID,,2020-02\n1,1,2",
        "RegionID,2025-02-30,202501,2025-1-31,2025-01-31 , 2025,-,/,1,13/1/2025,2025-0,🏠🏠🏠🏠-🏠🏠\n1,,2\n2\n3\n4",
    ]
    landed_at = dt.datetime(2025, 6, 1, tzinfo=dt.UTC)
    rows = [
        [
            file_id,
            f"f{len(text)}.csv",
            "home",
            dt.date(2025, 3 - file_id % 3, 15),
            landed_at - dt.timedelta(file_id),
            text,
        ]
        for file_id, text in enumerate(csv_texts)
    ]
    rows += [
        [90, *rows[4][1:]],
        [91, rows[4][1], "Rent", *rows[4][3:]],
        [92, "other.csv", *rows[4][2:]],
    ]
    return _make_table(
        ["file_id", "file_name", "metric", "released_on", "landed_at", "csv_text"], rows
    )


def _make_updates(rng):
    dates = [month_end(2025, 2)] * 4 + [
        month_end(2024, 2),
        dt.date(2024, 2, 1),
        month_end(2023, 2),
        None,
    ]
    dates += [
        month_end(2016, 7),
        month_end(2025, 3),
        month_end(2012, 1),
        month_end(2026, 2),
    ]
    delays = [
        dt.timedelta(0),
        dt.timedelta(1),
        dt.timedelta(1, microseconds=1),
        dt.timedelta(70),
    ]
    rows = []
    for update_id in range(400):
        published_at = dt.datetime(
            2025, rng.randint(2, 12), 1, tzinfo=dt.UTC
        ) - dt.timedelta(0, rng.randint(0, 1))
        rows.append(
            [
                update_id,
                rng.choice([1, 1, 1, 1, 2, 3, 3, 9, 12, 15, 77, HUGE_ID, None]),
                rng.choice([*STATES, None]),
                rng.choice(["home"] * 6 + ["rent"] * 4 + ["Home", None]),
                rng.choice(dates),
                _cents_to_decimal(
                    rng.choice(
                        [
                            None,
                            None,
                            0,
                            -500,
                            31_500_000,
                            31_500_001,
                            28_500_000,
                            115_500,
                            104_499,
                        ]
                    )
                ),
                published_at,
                published_at + rng.choice(delays),
            ]
        )
    rows += rng.sample(rows, 60) + [rows[3]] * 20
    rng.shuffle(rows)
    columns = [
        "update_id",
        "region_id",
        "state_name",
        "metric",
        "date",
        "amount",
        "published_at",
        "received_at",
    ]
    return _make_table(columns, rows)


def _make_directory():
    parents = {
        1: None,
        2: 1,
        17: 17,
        18: 19,
        19: 20,
        20: 18,
        21: 18,
        22: 404,
        23: 110,
        -7: None,
    }
    types = {1: "metro", 2: "city", 18: "county", 19: None, 22: "ZIP"}
    metros = {1: None, 17: None, 18: 404, 19: 404, 20: 404}
    rows = [
        [
            region,
            NAMES[region % len(NAMES)],
            types.get(region, "zip"),
            None if region == 16 else _state(region),
            1,
            parents.get(region, 2),
            metros.get(region, 1),
        ]
        for region in REGIONS
        if region != 24
    ]
    rows += [
        [region, "Chain", "county", "CC", None, region - 1, 1]
        for region in range(100, 111)
    ]
    return _make_table(
        [
            "region_id",
            "region_name",
            "region_type",
            "state_name",
            "size_rank",
            "parent_id",
            "metro_id",
        ],
        rows,
    )


def _make_events():
    rows = [
        [1, "nationwide", None, dt.date(2019, 3, 1)],
        [2, "overlapping", "AA", dt.date(2019, 8, 31)],
        [3, "undated", "AA", None],
        [4, "at the start", None, dt.date(2014, 2, 10)],
        [5, "at the end", None, dt.date(2024, 12, 10)],
        [6, "in the empty state", "", dt.date(2020, 1, 1)],
    ]
    return _make_table(["event_id", "event_name", "state_name", "start_date"], rows)


def _make_releases():
    """Build releases dated the first of each month. The third and fourth each shrink about 10% from the previous one."""

    def make_rows(metric, regions=10, months=10):
        dates = [month_end(2024, month + 1) for month in range(months)]
        return [
            [region, 1, "x" * 255, "zip", "AA", date, _cents_to_decimal(0), metric]
            for region in range(regions)
            for date in dates
        ]

    def make_row(**overrides):
        return [
            overrides.get(name, value)
            for name, value in zip(columns, make_rows("home")[0])
        ]

    columns = [*ID_COLUMNS, "date", "amount", "metric"]
    invalid_rows = [
        *[make_row(amount=_cents_to_decimal(5))] * 2,
        make_row(metric="rent"),
        *[make_row(region_id=None)] * 2,
        make_row(date=None, region_name="🏠" * 256, state_name="AA "),
        make_row(
            date=dt.date(2024, 1, 1), region_name="🏠" * 255, region_type="t" * 51
        ),
    ]
    releases = [
        [*make_rows("home"), make_row(metric="rent", state_name=None)],
        [
            *make_rows("home"),
            *make_rows("rent"),
            make_row(metric="Home", region_id=None, amount=_cents_to_decimal(-1)),
        ],
        [*make_rows("home", regions=9), *make_rows("rent", months=9), *invalid_rows],
        [*make_rows("home"), *make_rows("rent", months=8)],
        [
            *make_rows("home"),
            *make_rows("rent"),
            make_row(region_id=77, state_name=None, amount=_cents_to_decimal(-1)),
        ],
    ]
    archive_rows = [
        [*row, dt.date(2025, month, 1)]
        for month, release in enumerate(releases, 1)
        for row in release
    ]
    return _make_table([*columns, "released_on"], archive_rows)

"""Generators for small versions of all input tables, covering edge cases. All data is synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from urllib.parse import urlencode

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.retail import FEATURES, FORM_NAMES, MANIFEST_FIELDS

START_DATE = date(2020, 11, 20)
N_DAYS = 110

EDGE_CASE_FLOATS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Rain",
    "RAIN",
    "Rain ",
    "é",
    "é",
    "～",
    "😀",
    'a,"b"',
    "x\ny",
    "a.b`c\\",
]
EDGE_CASE_NUMERIC_STRINGS = [
    *[
        "",
        " ",
        "+4",
        "04",
        "-0",
        " 7 ",
        "\t7",
        "10.0",
        ".5",
        "31.",
        ".",
        "1e3",
        "1E-2",
        "1e",
        "1e999",
        "nan",
        "inf",
    ],
    *[
        "12d",
        "0x1F",
        "1_000",
        "1 2",
        "--1",
        "٣",
        "366",
        "53",
        "9223372036854775808",
        "NA",
        "null",
        "N/A",
        "n/a",
    ],
]

INVENTORY_HEADER = "Date,Store ID,Product ID,Units Sold,Price,Discount,Competitor Pricing,Demand Forecast,W,H"
MANIFEST_HEADER = ",".join(MANIFEST_FIELDS)


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_inventory_record(rng, store_id, product_id, offset):
    sale_date = START_DATE + timedelta(days=offset)
    delay_days = _maybe_edge_case(rng, 1, [0, 7, 8, 40, 100])
    return {
        "sale_date": sale_date,
        "store_id": store_id,
        "product_id": product_id,
        "units_sold": _maybe_edge_case(
            rng, 20 + 5 * (offset % 7) + rng.randrange(9), [None, None, 0, -3, 900]
        ),
        "price": (
            0.1
            if store_id == 2
            else _maybe_edge_case(rng, rng.uniform(1, 50), EDGE_CASE_FLOATS, 0.3)
        ),
        "discount": (
            None
            if store_id == 3 and offset < 45
            else _maybe_edge_case(rng, rng.choice([0, 5, 10]), [None])
        ),
        "competitor_pricing": (
            None
            if store_id == 4
            else _maybe_edge_case(rng, rng.uniform(1, 50), EDGE_CASE_FLOATS)
        ),
        "demand_forecast": _maybe_edge_case(
            rng, 20 + 5 * (offset % 7) + rng.random(), EDGE_CASE_FLOATS
        ),
        "weather_condition": None if offset < 33 else rng.choice(EDGE_CASE_TEXTS),
        "holiday_promotion": rng.choice([0, 1, 0, 1, -2, None]),
        "received_at": datetime.combine(
            sale_date + timedelta(days=delay_days), time(rng.choice([0, 23]))
        ),
    }


def store_inventory(rng):
    all_offsets = range(N_DAYS)
    offsets_by_key = {
        (1, 1): [*all_offsets] * 4,
        (1, 2): range(0, N_DAYS, 3),
        (2, 1): all_offsets,
        (3, 1): all_offsets,
        (4, 2): all_offsets,
        (5, 2): [offset for offset in all_offsets if offset % 7],
        (6, 3): range(29),
        (7, 3): range(40, 70),
        (-8, 3): [-200, *range(-150, -115), 105],
        (9, 0): [50],
        (None, 1): range(0, N_DAYS, 9),
        (1, None): range(0, N_DAYS, 9),
    }
    rows = [
        _generate_inventory_record(rng, *key, offset)
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    rows += [
        _generate_inventory_record(rng, store_id, 1, 5) | {"sale_date": None}
        for store_id in (1, 10)
    ] + rng.sample(rows, 30)
    rng.shuffle(rows)
    return [
        {"row_id": row_id} | row
        for row_id, row in zip(
            rng.sample(range(-50, 9999), len(rows)), rows, strict=True
        )
    ]


def inventory_lines(rng):
    edge_case_dates = [
        "2021-02-30",
        "2021-1-5",
        " 2021-01-05",
        "2021-01-05T23:59:59",
        "2021-01-05 24:00:00",
        "NA",
        "",
    ]
    edge_case_weather = [
        '"Rain, heavy"',
        '"a ""b"" c"',
        '""',
        '""""',
        '"NA"',
        " NA",
        '"open',
        'a"b',
        '"a"b',
        "#",
        "\\",
        " ",
    ]
    lines = [
        INVENTORY_HEADER,
        None,
        "",
        " ",
        "a;b;c",
        ",,,,,,,,,",
        ",,,,,,,,",
        ",,,,,,,,,,",
        INVENTORY_HEADER,
    ]
    lines.append(f'2021-01-05,1,1,1,1,1,1,1,"{"long, " * 5000}",1')
    record = "2021-01-06,1,1,1,1,1,1,1,Fog,1"
    lines += [
        record.replace("Fog", '"two\nlines"'),
        f"{record}\n{record}",
        f"{record}\r",
    ]
    for _ in range(600):
        numeric_fields = [
            _maybe_edge_case(
                rng,
                str(rng.randrange(3)),
                [*EDGE_CASE_NUMERIC_STRINGS, '"5"', '"1,2"'],
                0.05,
            )
            for _ in range(8)
        ]
        sale_date = _maybe_edge_case(
            rng, str(START_DATE + timedelta(days=rng.randrange(60))), edge_case_dates
        )
        lines.append(
            ",".join(
                [
                    sale_date,
                    *numeric_fields[:7],
                    _maybe_edge_case(rng, "Fog", edge_case_weather, 0.3),
                    numeric_fields[7],
                ]
            )
        )
    for start in (200, 400):
        lines[start] = INVENTORY_HEADER
    return [
        {
            "line_id": index,
            "file_name": f"feed {index // 200}.csv",
            "line_no": index % 200 + 1,
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]


def passengers(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\nb",
        "a\rb",
        "\tx\t",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "null",
        "ends\r",
        "long\n" * 3000,
    ]
    return [
        {
            "passenger_id": passenger_id,
            "survived": rng.choice([0, 0, 1, None, 3]),
            "pclass": rng.choice([1, 2, 10, None]),
            "name": rng.choice(texts),
            "age": rng.choice(
                [
                    *EDGE_CASE_FLOATS,
                    -1.5,
                    -0.5,
                    0.5,
                    2.5,
                    2.4,
                    140.0,
                    rng.uniform(0, 80),
                ]
            ),
            "relatives": rng.choice([0, 0, 4, -2]),
            "fare": rng.choice([0.1 + 0.2, 1e-300, rng.uniform(0, 500)]),
            "ticket": rng.choice(["shared", str(passenger_id)]),
            "cabin": rng.choice(texts),
            "port": rng.choice(EDGE_CASE_TEXTS),
            "form_version": 3,
            "refund": 0.1 if passenger_id % 9 == 0 else None,
            "remarks": rng.choice(texts),
        }
        for passenger_id in rng.sample(range(-20, 900), 300)
    ]


def manifest_files(rng):
    def generate_record():
        name = rng.choice(
            [
                '"Doe, ""Sam"""',
                '"two\nlines"',
                " padded ",
                "back\\",
                '"back\\"',
                "NA",
                '"null"',
                "é",
            ]
        )
        age = rng.choice(["", "N/A", " 4 ", "4.0", "-0.5", "1e1"])
        return f"{rng.randrange(99)},{rng.choice('01')},+{rng.choice('123')},{name},{age},0,,{rng.choice('1A')},NULL,x"

    contents = [
        None,
        "",
        MANIFEST_HEADER,
        MANIFEST_HEADER + "\r\n",
        'a,"b,c"\n1,2.5\n3\n4,x\n',
    ]
    for line_ending in ["\n", "\r\n"]:
        for suffix in ["", line_ending, line_ending * 2]:
            lines = [
                MANIFEST_HEADER,
                generate_record(),
                "",
                "1,2,3",
                generate_record() + ",extra",
                *[generate_record() for _ in range(12)],
            ]
            contents.append(line_ending.join(lines) + suffix)
    contents.append(
        f"{MANIFEST_HEADER}\r\n{generate_record()}\n{generate_record()}\r\n{generate_record()}\n"
    )
    contents += [contents[-1], f"{MANIFEST_HEADER}\n1,1,1,x,1,2.5,12d,7,8,9\n"]
    return [
        {"file_id": index, "file_name": "list.csv", "content": text}
        for index, text in enumerate(contents)
    ]


def _generate_request_features(rng):
    edge_cases = [
        *EDGE_CASE_NUMERIC_STRINGS,
        None,
        None,
        None,
        "7\n",
        "\x0b7\x0c",
        "\xa07",
        "1,200",
        "\x007",
    ]
    return {
        name: _maybe_edge_case(rng, str(rng.randrange(15)), edge_cases, 0.06)
        for name in FEATURES
    }


def score_requests(rng):
    # The timestamps include the hour skipped by the daylight saving time transition in North America.
    rows = [
        {
            "request_id": index,
            "received_at": datetime(2021, 3, 14)
            + timedelta(minutes=rng.randrange(0, 3000, 30)),
        }
        | _generate_request_features(rng)
        | {"extra": rng.choice([None, "x"])}
        for index in range(500)
    ]
    return rows + rng.sample(rows, 40) + [rows[0]] * 200


def form_posts(rng):
    bodies = [
        None,
        "",
        "&&",
        "=",
        "Price",
        "Price=&Price=2",
        "price=1",
        "%50rice=a=b",
        "Price=%zz%4",
        "Price=100%",
    ]
    bodies += [
        "Price=%C3%28%ff",
        "Price=%E2%82",
        "Price=%ED%A0%80",
        "Price=%2B+é%f0%9f%98%80",
    ]
    bodies += ["Holiday/Promotion=%%31", "Demand%20Forecast=1%262"]
    for _ in range(60):
        bodies.append(
            urlencode(
                {
                    FORM_NAMES[name]: text
                    for name, text in _generate_request_features(rng).items()
                    if text
                }
            )
        )
    return [
        {"post_id": index, "received_at": datetime(2021, 3, 15), "body": body}
        for index, body in enumerate(bodies)
    ]


def forecast_log(rng):
    rows = []
    for run_id in range(30):
        origin = START_DATE + timedelta(days=rng.choice([10, 20, 60, 100]))
        run = {
            "run_id": run_id,
            "store_id": rng.choice([1, 1, 2, 5, 99]),
            "origin_date": origin,
        }
        run["issued_at"] = datetime.combine(
            origin + timedelta(days=rng.choice([1, 1, 50])), time(7)
        )
        for model in rng.sample(["forest", "sarima", "Forest", "manual"], 3):
            for horizon in rng.sample(range(-1, 16), 12):
                forecast = _maybe_edge_case(
                    rng,
                    rng.uniform(0, 90),
                    [*EDGE_CASE_FLOATS, 2.5, 3.5, -2.5, 1e30],
                    0.2,
                )
                sale_date = origin + timedelta(days=horizon)
                status = _maybe_edge_case(rng, "ok", ["failed", "OK"], 0.04)
                rows.append(
                    run
                    | {
                        "model": model,
                        "sale_date": sale_date,
                        "forecast": forecast,
                        "status": status,
                    }
                )
    return rows + rng.sample(rows, 80)


def chart_files(rng):
    dates = ["2021-01-05", "2021-01-06T00:00:00", "2021-02-30", None, "soon"]
    full_trace = {
        "name": " é ",
        "x": dates,
        "y": [1, 2.5, None],
        "line": {"dash": "dot"},
    }
    figures = [
        [],
        [{}],
        [full_trace, full_trace],
        [{"y": [rng.random()]}, {"name": "bare", "x": []}, {"x": dates}],
    ]
    contents = [
        json.dumps({"layout": {}, "data": data}, indent=rng.choice([None, 2]))
        for data in figures
    ]
    valid_json = contents[2]
    actuals_trace = {
        "name": "Actual Sales",
        "x": [dates[1], dates[0], dates[0], dates[0]],
        "y": [0, None, 4, 9],
    }
    contents += [
        json.dumps(
            {
                "data": [
                    actuals_trace | {"x": [], "y": []},
                    full_trace,
                    actuals_trace,
                    actuals_trace | {"y": [7]},
                ]
            }
        )
    ]
    contents += [
        '{"data":[]}],"z":[1',
        '{"data":[]},"z":1',
        '{"data":[]},"complete":true}',
        '{"data":[]},1]',
    ]
    contents += [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '{"data": null}',
        '{"data": {}}',
        '{"data": "[]"}',
        "{'data': []}",
    ]
    contents += [
        valid_json[:-1],
        valid_json[:40],
        valid_json + "}",
        valid_json + " x",
        valid_json + valid_json,
        f"[{valid_json}]",
        f"\n {valid_json}\n",
    ]
    return [
        {"chart_id": index, "file_name": "chart.json", "content": text}
        for index, text in enumerate(contents)
    ]


def _business_table(rng):
    return [
        {
            "key": 2**60 + index % 40,
            "amount": rng.choice([*EDGE_CASE_FLOATS, rng.random()]),
            "label": rng.choice(EDGE_CASE_TEXTS),
            "moment": rng.choice([None, datetime(2021, 1, 1, microsecond=index % 3)]),
        }
        for index in range(60)
    ]


def write_edge_case_tables(output_dir):
    builders = [
        store_inventory,
        inventory_lines,
        passengers,
        manifest_files,
        score_requests,
        form_posts,
    ]
    builders_by_table = {
        builder.__name__: builder for builder in [*builders, forecast_log, chart_files]
    }
    builders_by_table |= dict.fromkeys(
        ["customer", "supplier", "part", "orders", "lineitem", "events"],
        _business_table,
    )
    for name, builder in builders_by_table.items():
        pq.write_table(
            pa.Table.from_pylist(builder(random.Random(name))),
            output_dir / f"{name}.parquet",
        )

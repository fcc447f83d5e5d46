"""Handwritten test data for a two-product shop. All values, even malformed ones, are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.sources.schemas import SCHEMAS

NAN = float("nan")
BIG_SKU = 2**53 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

day = date.fromisoformat


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def as_records(*records: dict) -> str:
    """Serialise a batch body as double-encoded, record-oriented JSON."""
    return json.dumps(json.dumps(records))


def as_columns(*records: dict) -> str:
    """Serialise a batch body as double-encoded, column-oriented JSON."""
    columns: dict[str, dict] = {}
    for row_index, record in enumerate(records):
        for field, value in record.items():
            columns.setdefault(field, {})[str(row_index)] = value
    return json.dumps(json.dumps(columns))


def make_request(dates, sku, user_id, **extra_fields) -> dict:
    return {"dates": dates, "SKU": sku, "user_id": user_id, **extra_fields}


def arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].declared.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


CLEAN_TABLES = {
    "purchases": [
        (day("2019-01-02"), 1, 10, 100.0, utc_timestamp("2019-01-03 02:00")),
        (day("2019-01-02"), 1, 10, 110.0, utc_timestamp("2019-01-03 02:00")),
        (day("2019-01-02"), 1, None, 120.0, utc_timestamp("2019-01-03 02:00")),
        (day("2019-11-04"), 1, 11, 90.0, utc_timestamp("2019-11-05 02:00")),
        (day("2019-11-05"), 1, 12, None, utc_timestamp("2019-11-06 02:00")),
        (day("2019-11-04"), 2, 10, 50.0, utc_timestamp("2019-11-05 02:00")),
        (day("2019-12-30"), 2, 13, 60.0, utc_timestamp("2019-12-31 02:00")),
        (None, 2, 14, 70.0, utc_timestamp("2019-11-05 02:00")),
        (day("2019-11-04"), None, 15, 80.0, utc_timestamp("2019-11-05 02:00")),
    ],
    "sku_catalog": [
        (1, "F0", "U0", "a", "b", "V0", "B0", day("2019-01-01"), day("2020-01-01")),
        (2, "F1", "U0", "a", "c", None, "B0", day("2019-06-01"), day("2019-12-01")),
    ],
    "competitor_prices": [
        (1, 2019, 1, 100.0, 110.0, 150.0, utc_timestamp("2018-12-31 05:00")),
        (1, 2019, 45, 80.0, None, 100.0, utc_timestamp("2019-11-04 05:00")),
        (2, 2019, 1, 40.0, 50.0, 60.0, utc_timestamp("2018-12-31 05:00")),
        (2, 2019, 45, 0.0, 30.0, 60.0, utc_timestamp("2019-11-07 05:00")),
        (2, 2020, 1, 900.0, 900.0, 900.0, utc_timestamp("2019-12-30 05:00")),
    ],
    "promo_weeks": [(1, 2019, 1, 0.25)],
    "sales_plan": [(1, 2019, 11, 30)],
    "wholesale_costs": [(2, 2019, 1, 1, 20.0), (2, 2019, 12, 1, 35.0)],
    "price_requests": [
        ("2019-01-03", 1, 20, 0),
        ("2019-11-06", 1, 21, 0),
        ("2019-12-10", 1, 22, 0),
        ("2019-11-06", 2, 23, 1),
        ("2019-12-30", 2, 24, 1),
        ("2019-12-10", 3, 25, 1),
    ],
    "purchase_files": [
        (
            "a.csv",
            utc_timestamp("2019-12-01 21:00"),
            "dates,SKU,user,price\n2019-11-04,1,30,96\n",
        ),
        (
            "b.csv",
            utc_timestamp("2019-12-20 21:00"),
            "price,user,SKU,dates\n55.5,31,2,2019-12-20\n",
        ),
    ],
    "request_batches": [
        (
            "a",
            0,
            utc_timestamp("2019-12-01 08:00"),
            as_records(make_request("2019-11-06", 1, 21)),
        ),
        (
            "a",
            1,
            utc_timestamp("2019-12-02 08:00"),
            as_columns(make_request("2019-12-30", 2, 24)),
        ),
        (
            "a",
            30,
            utc_timestamp("2019-12-31 08:00"),
            '{"status": "batch processing finished "}',
        ),
    ],
    "feedback_batches": [
        (
            "a",
            0,
            utc_timestamp("2019-12-01 11:00"),
            as_records(make_request("2019-11-06", 1, 21, price=79, bought=1)),
        ),
    ],
    "score_replies": [
        ("a", 0, utc_timestamp("2019-12-01 12:00"), '{"result": 10}'),
        ("a", 1, utc_timestamp("2019-12-02 12:00"), '{"result": 25}'),
        ("a", 2, utc_timestamp("2019-12-03 12:00"), '{"result": 22.5}'),
    ],
}

_EDGE_CASE_REQUESTS = (
    make_request("2019-12-03T00:00:00.000Z", BIG_SKU, 1),
    make_request("2019-12-03", BIG_SKU, 1, channel="kiosk"),
    make_request("2019-02-30", 1, 2),
    make_request(None, 1, None),
    make_request("2019-12-03", "1", 2.0),
    make_request("2019-12-04", 4, 5),
    {"channel": "web"},
)
_EDGE_CASE_FEEDBACK = (
    make_request("2019-12-03", BIG_SKU, 1, price=9.5, bought=1),
    make_request("2019-12-03", BIG_SKU, 1, price=None, bought=1),
    make_request("2019-12-03", BIG_SKU, 9, price=1e3, bought=0),
    make_request("2019-12-04", 4, 5, price="free", bought=True),
    make_request("n/a", 1, 2, price=3, bought=2),
    make_request("2019-12-04", 77, 5, price=3, bought=0),
)

_EDGE_CASE_ROWS = {
    "purchases": [
        *[(day("2019-10-30"), BIG_SKU, 1, 10.0, utc_timestamp("2019-10-31 23:59:59"))]
        * 3,
        *[
            (
                day(f"2019-10-{n:02}"),
                BIG_SKU,
                n,
                9.0 + n % 2,
                utc_timestamp("2019-10-20"),
            )
            for n in range(1, 13)
        ],
        (day("2019-10-02"), BIG_SKU, 2, 12.0, utc_timestamp("2019-11-01 00:00")),
        (day("2019-11-02"), BIG_SKU, 2, NAN, utc_timestamp("2019-11-09 23:00")),
        (day("2019-11-02"), BIG_SKU, 3, 0.0, utc_timestamp("2019-11-10 00:00")),
        (day("2019-11-02"), BIG_SKU, 3, -0.0, utc_timestamp("2019-11-03 02:00")),
        (day("2019-11-03"), BIG_SKU, None, -5.0, utc_timestamp("2019-11-04 02:00")),
        (day("2019-11-30"), BIG_SKU, 4, 20.0, utc_timestamp("2019-12-01 02:00")),
        (day("2019-11-04"), 4, 1, None, utc_timestamp("2019-11-05 02:00")),
        (day("2018-12-31"), 5, 1, 7.0, utc_timestamp("2019-01-01 02:00")),
        (day("2019-12-31"), 5, 1, 8.0, utc_timestamp("2020-01-01 02:00")),
        (None, None, None, None, utc_timestamp("2020-01-01 02:00")),
    ],
    "sku_catalog": [
        (1, "f0", "U0 ", "a", "b", 'W, "X" & `Y`', "007", None, None),
        (
            BIG_SKU,
            "F0",
            "",
            None,
            None,
            "Z\xe9",
            "B0.5",
            day("2019-11-02"),
            day("2019-10-05"),
        ),
        (
            BIG_SKU,
            "F0",
            "",
            None,
            None,
            "Z\xe9",
            "B0.5",
            day("2019-11-02"),
            day("2019-10-05"),
        ),
        (
            5,
            "F0",
            "u0",
            "a",
            "b",
            "Ze\u0301",
            "7",
            day("2019-11-01"),
            day("2199-12-31"),
        ),
        (None, "F9", "U9", "a", "b", " V0", "", day("2018-01-01"), None),
        (None, None, None, None, None, None, None, None, None),
    ],
    "competitor_prices": [
        (1, 2019, 45, 70.0, NAN, None, utc_timestamp("2019-11-06 23:30")),
        (1, 2019, 45, 70.0, 60.0, None, utc_timestamp("2019-11-06 23:30")),
        *[(BIG_SKU, 2019, 49, 10.0, 10.0, -1.0, utc_timestamp("2019-12-02 05:00"))] * 2,
        (BIG_SKU, 2019, 49, None, NAN, None, utc_timestamp("2019-12-03 08:00")),
        (BIG_SKU, 2019, 40, 9.0, None, 11.0, utc_timestamp("2019-10-06 05:00")),
        (BIG_SKU, 2019, 41, 9.5, None, 11.0, utc_timestamp("2019-10-07 05:00")),
        (4, 2019, 49, None, None, None, utc_timestamp("2019-12-02 05:00")),
        (4, 2019, 49, 3.0, 4.0, 5.0, utc_timestamp("2019-12-05 00:00")),
        (5, 2019, 0, 1.0, None, None, utc_timestamp("2019-01-05 05:00")),
        (None, 2019, 49, 1.0, 1.0, 1.0, utc_timestamp("2019-12-02 05:00")),
        (1, None, None, 1.0, 1.0, 1.0, utc_timestamp("2019-12-02 05:00")),
    ],
    "promo_weeks": [
        (1, 2019, 1, 25.0),
        (1, 2019, 45, NAN),
        (1, 2019, 45, None),
        (2, 2019, 45, 0.0),
        (2, 2019, 45, -0.0),
        (5, 2018, 1, 0.1),
        (5, 2019, 1, 0.1),
        (5, 2019, 2**31 - 1, 0.1),
        (4, 2019, 45, 0.1),
        (9, 2019, 45, 0.1),
        (None, 2019, 45, 0.5),
    ],
    "sales_plan": [
        (1, 2019, 11, 2),
        (BIG_SKU, 2019, 10, 5),
        (BIG_SKU, 2019, 10, None),
        (BIG_SKU, 2019, 11, 0),
        (9, 2019, 13, 4),
        (2, None, 11, 4),
    ],
    "wholesale_costs": [
        (1, 2019, 11, 45, 75.0),
        (1, 2019, 11, 45, NAN),
        (1, 2019, 11, 45, 60.0),
        (BIG_SKU, 2019, 10, 44, 0.0),
        (BIG_SKU, 2019, 12, 49, 25.0),
        (2, 2019, None, 45, 1.0),
    ],
    "price_requests": [
        *[("2019-12-03 10:00:00", BIG_SKU, 1, 2)] * 2,
        ("2019-12-02", BIG_SKU, None, 2),
        ("2019-12-04", 4, 1, 2),
        ("2019-12-31", 5, 1, 2),
        ("2019-12-03", None, 1, 2),
        (None, 1, 1, 2),
        *[
            (text, 1, 1, 3)
            for text in ("", "n/a", "2019-02-30", "2019-1-3", " 2019-01-03")
        ],
    ],
    "purchase_files": [
        CLEAN_TABLES["purchase_files"][0],
        ("null.csv", utc_timestamp("2019-12-02 21:00"), None),
        ("header.csv", utc_timestamp("2019-12-03 21:00"), "dates,SKU,user,price"),
        (
            "short.csv",
            utc_timestamp("2019-12-04 21:00"),
            "dates,sku,user,price\n2019-12-01,1,1,1\n",
        ),
        (
            "mixed.csv",
            utc_timestamp("2019-12-19 21:00"),
            '\ufeff"dates",SKU,note,user,price\r\n2019-11-04,1,"a, ""b""",NaN,\r\n\r\n'
            '2019-12-20,2,,7,"1,5"\r\n2019-12-32,2,,7,1\r\n2019-12-20,2\r\n,2,,7,-1.5\r\n',
        ),
    ],
    "request_batches": [
        *[("B", 0, utc_timestamp("2019-12-03 08:00"), as_records(*_EDGE_CASE_REQUESTS))]
        * 2,
        (
            "b",
            0,
            utc_timestamp("2019-12-03 07:59:59"),
            as_columns(*_EDGE_CASE_REQUESTS),
        ),
        ("b", 1, utc_timestamp("2019-12-04 08:00"), as_records()),
        (
            "b",
            2,
            utc_timestamp("2019-12-05 08:00"),
            as_records(*_EDGE_CASE_REQUESTS)[:-9],
        ),
        (
            "b",
            3,
            utc_timestamp("2019-12-06 08:00"),
            '{"status": "batch processing finished"}',
        ),
        (
            "b",
            29,
            utc_timestamp("2020-01-02 08:00"),
            as_records(make_request("2019-12-30", 2, 1)),
        ),
        ("c", 5, utc_timestamp("2019-12-06 08:00"), None),
    ],
    "feedback_batches": [
        *[("B", 0, utc_timestamp("2019-12-04 08:00"), as_columns(*_EDGE_CASE_FEEDBACK))]
        * 2,
        ("b", 0, utc_timestamp("2019-12-04 08:00"), as_records(*_EDGE_CASE_FEEDBACK)),
        (
            "a",
            1,
            utc_timestamp("2019-12-02 07:00"),
            as_records(make_request("2019-12-30", 2, 24, price=40, bought=1)),
        ),
        ("d", 0, utc_timestamp("2019-12-01 08:00"), "<html>Bad gateway</html>"),
    ],
    "score_replies": [
        CLEAN_TABLES["score_replies"][1],
        ("a", 3, utc_timestamp("2019-12-04 12:00"), '{"result": "30"}'),
        (
            "b",
            7,
            utc_timestamp("2019-12-01 12:00"),
            '{"status": "ok", "result": 2.25e1}',
        ),
        ("b", 2, utc_timestamp("2019-12-09 12:00"), '{"result": -4}'),
        (
            "b",
            3,
            utc_timestamp("2019-12-09 12:00"),
            '{"Result": 1, "detail": {"result": 2}}',
        ),
        ("b", 4, utc_timestamp("2019-12-09 12:00"), '{"result": 1} and more'),
        ("B", 0, utc_timestamp("2019-12-09 12:00"), '{"result": 0}'),
        ("c", 0, utc_timestamp("2019-12-09 12:00"), '[{"result": 1}]'),
        ("c", 1, utc_timestamp("2019-12-09 12:00"), None),
    ],
}

DIRTY_TABLES = {
    table: rows + _EDGE_CASE_ROWS[table] for table, rows in CLEAN_TABLES.items()
}

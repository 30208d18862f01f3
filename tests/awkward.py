"""Small raw tables covering key collisions, boundary values and malformed text.

All data is synthetic. Values are drawn from small pools so that ties, duplicates and rows
exactly on a cutoff occur frequently.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
COUNT = pa.int32()
TEXT = pa.string()
DAY = pa.date32()
MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")
_DIMENSION_SCHEMAS = {
    "customer": {"customer_id": ID, "customer_name": TEXT, "country": TEXT},
    "product": {
        "product_id": ID,
        "product_name": TEXT,
        "category": TEXT,
        "price": MONEY,
    },
    "salesperson": {"salesperson_id": ID, "salesperson_name": TEXT, "region": TEXT},
}
_CDC_METADATA_COLUMNS = {"_synced_at": TIME, "_landed_at": TIME, "_deleted": pa.bool_()}
RAW_SCHEMAS = {
    "salesfact": {
        **dict.fromkeys(
            ["sales_id", "customer_id", "product_id", "salesperson_id"], ID
        ),
        **{"date": DAY, "quantity": COUNT, "total_amount": MONEY, "note": TEXT},
        **{"_synced_at": TIME, "_landed_at": TIME},
    },
    **{
        f"dim{name}": {**columns, "_synced_at": TIME}
        for name, columns in _DIMENSION_SCHEMAS.items()
    },
    **{
        f"{name}_feed": {"change_id": ID, **cols, **_CDC_METADATA_COLUMNS}
        for name, cols in _DIMENSION_SCHEMAS.items()
    },
    "dimdate": {
        "date": DAY,
        "year": COUNT,
        "month": COUNT,
        "day": COUNT,
        "_synced_at": TIME,
    },
    "country_currency": dict.fromkeys(["country", "currency", "currency_code"], TEXT),
    "lake_files": {"file_path": TEXT, "modified_at": TIME, "content": TEXT},
    "db_columns": {
        **dict.fromkeys(["db_name", "table_schema", "table_name", "table_type"], TEXT),
        **{"column_name": TEXT, "ordinal_position": COUNT, "data_type": TEXT},
    },
    "api_payloads": {
        "payload_id": ID,
        "fetched_at": TIME,
        "http_status": COUNT,
        "body": TEXT,
    },
}

TEXTS = [
    *[
        None,
        "",
        " ",
        "NA",
        "NULL",
        "\\N",
        "007",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "end\\",
        "#1",
    ],
    *[
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "\ttab ",
        "é",
        "e\u0301",
        "📦",
        "ｚ",
    ],
    "x" * 40_000,
]
NAMES = [
    None,
    "",
    "Ana Bel",
    " ana  bel",
    "ANA BEL",
    "Bo",
    "é",
    "e\u0301",
    "📦",
    "ｚ",
    "a,\n",
]
LOCATIONS = [None, "", "North", " north ", "Île", "South"]
IDS = [0, -1, 1, 2, 3, 4, 5, 2**62 + 1]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.01", "-5.50", "5.50", "20", "9999999999999999.99"]),
]
_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMESTAMPS = [
    *[
        datetime(2022, 12, 15),
        datetime(2023, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
    ],
    *[
        datetime(2024, 7, 1),
        datetime(2024, 7, 1, 1),
        datetime(2024, 7, 2),
        datetime(2024, 9, 1),
    ],
    *[datetime(2024, 10, 1), datetime(2024, 12, 31, 6), datetime(2025, 1, 1)],
]
TIMESTAMPS = [
    ts + offset
    for ts in _BOUNDARY_TIMESTAMPS
    for offset in (-_MICROSECOND, 0 * _MICROSECOND, _MICROSECOND)
]
DATES = [
    *[
        date(1970, 1, 1),
        date(2023, 8, 17),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 8, 14),
    ],
    *[date(2024, 8, 15), date(2024, 8, 31), date(2024, 9, 30), date(2024, 10, 1)],
    *[date(2024, 12, 1), date(2024, 12, 2), date(2024, 12, 31), date(2025, 1, 1)],
]

_KEY_STRINGS = [
    "",
    "0",
    "-3",
    "007",
    "5.0",
    "5.5",
    " 4",
    "+4",
    "9223372036854775808",
    *"123456789",
]
_COUNT_STRINGS = ["", "1", "2.0", "2.00", "2147483648", "-7", "1", "3"]
_TIMESTAMP_STRINGS = [
    "",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00.000001",
    "2024-01-01 24:00:00",
]
_NON_NULL_TEXTS = [text for text in TEXTS if text is not None]
_LAKE_COLUMN_VALUES = {
    "payments": {
        "payment_id": _KEY_STRINGS,
        "paid_on": ["", "2024-02-29", "2024-01-05", "2023-02-29", "2024-1-5"],
        "amount": [
            "",
            "1",
            "-2.5",
            "3.25",
            "3.255",
            "1e3",
            "9999999999999999.99",
            "1" * 17,
        ],
        "instalments": _COUNT_STRINGS,
        "voucher": _NON_NULL_TEXTS,
    },
    "shipments": {
        "shipment_id": _KEY_STRINGS,
        "shipped_at": _TIMESTAMP_STRINGS,
        "weight_kg": ["", "1", "0.125", "-2.5", "NaN"],
        "express": ["", "True", "False", "False", "true"],
        "country": _NON_NULL_TEXTS,
    },
    "tickets": {
        "ticket_id": _KEY_STRINGS,
        "opened_at": _TIMESTAMP_STRINGS,
        "Subject": _NON_NULL_TEXTS,
        "body": _NON_NULL_TEXTS,
    },
    "odd table [1]": {
        "id.no": _KEY_STRINGS,
        "other": _KEY_STRINGS,
        "a,b": _NON_NULL_TEXTS,
    },
}
_PEOPLE = [
    {"name": " Zoë ", "craft": "A\n1"},
    {"name": None, "craft": "B"},
    {"Name": "x"},
    {},
]
_JSON_PAYLOADS = [
    json.dumps({"number": 3, "people": _PEOPLE}),
    json.dumps(
        {"people": _PEOPLE[:1] * 2, "extra": [1.5], "number": -(2**40)}, indent=1
    ),
    *[
        json.dumps({"number": number, "people": _PEOPLE})
        for number in (2.0, "2", True, None)
    ],
    *[json.dumps({"number": 1, "people": people}) for people in ([], {}, "[]", None)],
    json.dumps([{"number": 1, "people": _PEOPLE}]),
    json.dumps({"Number": 1, "people": _PEOPLE}),
    json.dumps({"number": 1, "people": _PEOPLE})[:-1],
    *[
        json.dumps({"number": 1, "people": _PEOPLE}) + suffix
        for suffix in (" \n", "x", "]", ",1")
    ],
    *["{'number': 1, 'people': []}", "<html></html>", "", "null", None],
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all raw tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema.items()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table that violate constraints the source doesn't guarantee."""
    rng = random.Random(seed)

    def generate_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    ids = [None, *IDS]
    timestamps = [None, None, *TIMESTAMPS]
    dates = [None, *DATES]
    sale_ids = [None] * 6 + [*range(-3, 150), 16383, 16384, 40_000, 2**62 + 1]
    quantities = [None, 0, -1, 1, 2, 3, 2**31 - 1]
    sales_pools = [
        sale_ids,
        ids,
        ids,
        ids[:4],
        dates,
        quantities,
        AMOUNTS,
        TEXTS,
        timestamps,
        TIMESTAMPS,
    ]
    tables = {
        "salesfact": with_duplicates(generate_rows(700, *sales_pools)),
        "dimdate": generate_rows(20, dates, [None, 1999], [None, 13], [1], timestamps),
        "country_currency": with_duplicates(
            generate_rows(8, LOCATIONS, TEXTS, [None, "AAA", "aaa", "BBB"])
        ),
        "lake_files": _generate_lake_files(rng),
        "api_payloads": [
            (payload_id, TIMESTAMPS[0], *response)
            for payload_id, response in enumerate(
                [(200, body) for body in _JSON_PAYLOADS]
                + [(status, _JSON_PAYLOADS[0]) for status in (None, 399, 400)]
            )
        ],
    }
    for name, columns in _DIMENSION_SCHEMAS.items():
        attribute_pools = [NAMES, LOCATIONS, AMOUNTS[:3]][: len(columns) - 1]
        tables[f"dim{name}"] = with_duplicates(
            generate_rows(14, ids, *attribute_pools, timestamps)
        )
        member_ids = [*IDS[1:], *range(10, 22)]
        changes = generate_rows(
            120,
            member_ids,
            *attribute_pools,
            timestamps,
            TIMESTAMPS,
            [False] * 4 + [True],
        )
        tables[f"{name}_feed"] = with_duplicates(
            [(change_id, *row) for change_id, row in enumerate(changes, -100)]
        )

    table_names = ["a", "A", "b", "c", "d", "e", "f", "g", "pg_buffercache"]
    catalog_pools = [["source", "target"], ["public", "other"], table_names, ["VIEW"]]
    columns = dict.fromkeys(
        generate_rows(70, *catalog_pools, ["id", "ID", "x", "ingestion_time"])
    )
    tables["db_columns"] = [
        (*column, *generate_rows(1, [2, 3], ["int", "text"])[0]) for column in columns
    ]
    return tables


def _generate_lake_files(rng: random.Random) -> list[tuple]:
    contents = {
        "coupons/coupons.csv": "coupon_id,code\n",
        "depots.v2.csv": 'depot_id,depot_name\n-8,x\n"0",""',
        "payments.csv": "payment_id\n11\n",
        "tickets.csv": "ticket_id\n12\n",
        "shipments.csv": "shipment_id\n13\n",
        "_loose": 'n\n""\n\n4\n',
        "blank/blank.csv": "\ufeff\r\n\n",
        "tickets/old/tickets_20240230000000.csv": "",
        "tickets_archive/tickets_20240101000000.csv": "ticket_id\n1\n",
    }
    for table, pools in _LAKE_COLUMN_VALUES.items():
        for file_index in range(14):
            header = rng.sample(list(pools), len(pools) - rng.choice([0, 0, 1]))
            header = list(pools) if rng.random() < 0.5 else header
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
            )
            writer.writerow(header)
            for _ in range(rng.randrange(12)):
                record = [rng.choice(pools[name]) for name in header]
                duplicated = [record, [], record]
                truncated = [record[1:]]
                writer.writerows(rng.choice([[record]] * 6 + [duplicated, truncated]))
            path = f"{table}/{table}_202403100230{file_index:02d}.csv"
            contents[path] = rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()
    return [
        (path, rng.choice(TIMESTAMPS), content) for path, content in contents.items()
    ]

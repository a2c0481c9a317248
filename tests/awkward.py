"""Small input tables with key collisions, nulls and extreme values. All names, emails and corruption are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StringType

from tallydock.campaign import tables as campaign
from tallydock.freight import tables as freight
from tallydock.functions.text import WHITE_SPACE
from tallydock.schema import Field

SCHEMAS = {
    "order_export": freight.EXPORT_SCHEMA,
    "later_export": freight.EXPORT_SCHEMA,
    "export_lines": freight.ARCHIVE_SCHEMA,
    **{f"stored_{spec.name}": spec.schema for spec in freight.TABLES},
    **{campaign.MIGRATED_NAMES[spec.name]: spec.schema for spec in campaign.TABLES},
}

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
ID_COUNTS = {
    "warehouse_id": 18,
    "carrier_id": 14,
    "product_id": 16,
    "customer_id": 50,
    "order_id": 90,
    "order_item_id": 500,
    "shipment_id": 160,
}
EDGE_CASE_STRINGS = [
    "ACRE-END",
    "o'dell",
    "3rd mile",
    "Émɛ ɔda",
    'Say "when", then',
    "nan",
    "",
    "🚚x",
    "🚚🚚",
    "ab",
    "abc",
    "a_b",
]
EDGE_CASE_DATES = [
    date(year, 1, 1) + timedelta(days=offset)
    for year in range(2024, 2028)
    for offset in (-1, 0, 3, 180)
]
BAD_FIELDS = [
    "1.5",
    "3.00",
    " 7 ",
    "\t7",
    "+4",
    "1e3",
    ".5",
    "5.",
    "-0.005",
    "0.994999",
    "9" * 19,
    "9" * 16 + ".995",
]
BAD_FIELDS += [
    "2025-02-29",
    "2024-02-29 ",
    "2025-1-5",
    "2025-01-05T00",
    "NA",
    " NA",
    "None",
    "none",
    " ",
    "٣",
    "1\x85",
]


def _generate_valid_value(rng: Random, field: Field) -> object:
    """Generate a value that satisfies the field's constraints, occasionally a boundary value."""
    use_boundary = rng.random() < 0.04
    if not field.required and rng.random() < 0.2:
        return None
    if field.name in ID_COUNTS:
        return (
            rng.choice([-LONG_MAX - 1, LONG_MAX, 2**40])
            if use_boundary
            else rng.randrange(-1, ID_COUNTS[field.name])
        )
    if field.allowed:
        return rng.choice(field.allowed)
    if field.name == "email":
        return rng.choice(
            [
                "",
                "Not Given",
                " NOT GIVEN",
                *(f"user{n}@mail.example" for n in range(25)),
            ]
        )
    if isinstance(field.data_type, StringType):
        return (
            "🚚" * field.max_length
            if use_boundary
            else rng.choice(EDGE_CASE_STRINGS) + rng.choice(["", "", " ", "s"])
        )
    if isinstance(field.data_type, DateType):
        return (
            rng.choice([date(1, 1, 1), date(9999, 12, 31)])
            if use_boundary
            else rng.choice(EDGE_CASE_DATES)
        )
    if isinstance(field.data_type, DecimalType):
        min_unscaled = -9 if field.minimum is None else 0
        return (
            Decimal(
                10**field.data_type.precision - 1
                if use_boundary
                else rng.randrange(min_unscaled, 30)
            )
            / 100
        )
    return INT_MAX if use_boundary else rng.randint(1, 3)


def _generate_valid_row(rng: Random, fields: Sequence[Field]) -> dict:
    row = {field.name: _generate_valid_value(rng, field) for field in fields}
    for id_column, date_column in (freight.ORDERS.key, freight.SHIPMENTS.key):
        if date_column in row and rng.random() < 0.85:
            row[date_column] = EDGE_CASE_DATES[row[id_column] % len(EDGE_CASE_DATES)]
    return row


def _generate_export_row(rng: Random, error_rate: float) -> dict:
    row = _generate_valid_row(rng, freight.EXPORT_FIELDS)
    for field in freight.EXPORT_FIELDS:
        value = row[field.name]
        if isinstance(value, str) and rng.random() < 0.2:
            padding = [space for space in WHITE_SPACE if space not in "\r\n"]
            row[field.name] = rng.choice(padding) + value + rng.choice(padding)
        if rng.random() < error_rate:
            bad_values = [None]
            if isinstance(field.data_type, StringType):
                bad_values += [
                    " \u3000",
                    "x" * (field.max_length + 1),
                    (value or "").lower(),
                ]
            elif isinstance(field.data_type, DecimalType):
                bad_values += [Decimal("-0.01"), Decimal(10**8), Decimal(-(10**10))]
            elif field.name == "quantity":
                bad_values += [0, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2]
            row[field.name] = rng.choice(bad_values)
    return row


def _format_csv_line(values: Sequence[object], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_csv_lines(rng: Random, num_rows: int, error_rate: float) -> list[str]:
    columns = rng.sample(freight.EXPORT_COLUMNS, len(freight.EXPORT_COLUMNS))
    columns = rng.choice(
        [
            columns,
            ["notes", *columns],
            [name for name in columns if name != "customer_country"],
        ]
    )
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    lines = [_format_csv_line(columns, quoting)]
    for _ in range(num_rows):
        row = _generate_export_row(rng, error_rate)
        values = [
            rng.choice(BAD_FIELDS) if rng.random() < error_rate else row.get(name)
            for name in columns
        ]
        line = _format_csv_line(values, quoting)
        malformed_lines = [
            "",
            " ",
            lines[0],
            line + ",",
            line[:-9],
            '"' + line,
            line + '"',
            line.replace(",", ', "x"', 1),
        ]
        lines.append(
            rng.choice(malformed_lines) if rng.random() < 8 * error_rate else line
        )
    return lines


def _generate_archive(rng: Random) -> list[dict]:
    files = {
        "z first.csv": _generate_csv_lines(rng, 120, 0.02),
        "_a+b%41=[é].csv": _generate_csv_lines(rng, 120, 0.02),
        "007": _generate_csv_lines(rng, 60, 0.01),
        "sound/one.csv": _generate_csv_lines(rng, 1, 0),
        "sound two.csv": _generate_csv_lines(rng, 2, 0),
        "header only.csv": _generate_csv_lines(rng, 0, 0),
        "few columns.csv": ["order_id,Email", "1,x", "x,1", ","],
        "broken header.csv": ['order_id,"email', "1,x"],
        "blank header.csv": ["", "1", "1,2"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_no": 7 * n - 50, "file_name": name, "line_text": line}
        for n, (name, line) in enumerate(lines)
    ]


def _generate_freight_tables(rng: Random) -> dict[str, list[dict]]:
    export_rows = [_generate_export_row(rng, 0.02) for _ in range(450)]
    export_rows += [dict(row) for row in rng.choices(export_rows, k=40)]
    stored_tables = {}
    for spec in freight.TABLES:
        rows = [
            _generate_valid_row(rng, spec.fields) for _ in range(2 * ID_COUNTS[spec.id])
        ]
        for key in filter(None, [spec.key, spec.unique_name and [spec.unique_name]]):
            rows = list(
                {tuple(row[name] for name in key): row for row in rows}.values()
            )
        stored_tables[f"stored_{spec.name}"] = rows
        for row in rng.sample(export_rows, 40):
            row.update(rng.choice(rows))
    line_numbers = rng.sample(range(-100, 2**40), len(export_rows))
    numbered_rows = [
        {"line_no": line_no, **row} for line_no, row in zip(line_numbers, export_rows)
    ]
    return {
        "order_export": numbered_rows,
        "export_lines": _generate_archive(rng),
        **stored_tables,
    }


def _generate_campaign_tables(rng: Random) -> dict[str, list[dict]]:
    ages = [
        None,
        -1,
        17,
        18,
        24,
        25,
        34,
        35,
        44,
        45,
        54,
        55,
        64,
        65,
        100,
        101,
        118,
        118,
    ]
    incomes = [None, -5, 0, 29_999, 30_000, 59_999, 60_000, 79_999, 80_000, INT_MAX]
    customers = [
        {"customer_id": n, "age": rng.choice(ages), "income": rng.choice(incomes)}
        for n in range(-1, 24)
    ]
    offer_types = (
        ["informational"] * 6 + ["bogo", "discount"] * 3 + ["Informational", None]
    )
    durations = [0, 5, 24, None, -3, rng.choice([30, INT_MAX])]
    offers = [
        {
            "offer_id": n - 1,
            "offer_type": offer_type,
            "difficulty": rng.choice([None, -2, 0, 10, 50]),
            "reward": rng.choice([None, -1, 2]),
            "duration": durations[n % len(durations)],
        }
        for n, offer_type in enumerate(offer_types)
    ]
    event_types = [*campaign.EVENT_KINDS.values()] * 5 + [
        None,
        "Transaction",
        "offer viewed ",
    ]
    event_times = [*range(-8, 50), *range(470, 500), *range(712, 724)]
    event_times += [None, None, INT_MAX, INT_MAX - 3, -INT_MAX - 1, 786_432]
    events = [
        {
            "event_id": event_id,
            "customer_id": rng.choice([None, LONG_MAX, *[3] * 6, *range(-1, 10)]),
            "offer_id": rng.choice(
                [None, None, LONG_MAX, *range(-1, len(offer_types) - 2)]
            ),
            "event_type": rng.choice(event_types),
            "time_hours": rng.choice(event_times),
        }
        for event_id in rng.sample(range(-500, 2**35), 1_500)
    ]
    return {
        "loyalty_customers": customers + rng.choices(customers, k=6),
        "offers": offers,
        "campaign_events": events + rng.choices(events[:40], k=150),
    }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    base_tables = _generate_freight_tables(rng) | _generate_campaign_tables(rng)
    return base_tables | {
        "later_export": [
            {"line_no": line_no, **_generate_export_row(rng, 0.02)}
            for line_no in range(40)
        ]
    }


def write(data_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> Path:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return data_dir

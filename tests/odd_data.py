"""A small dataset of data quality edge cases. All names, ids and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockturn.schemas import FEED_COLUMNS, MONEY, PENDING, PROCESSED, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(10, 2),
}

# The last two SKUs sort differently by code point than by UTF-16 code unit.
SKUS = [
    "A",
    "a",
    "A ",
    "É",
    "E\u0301",
    *(f"S{n}" for n in range(12)),
    "\uffee",
    "\U0001f514",
]
TEXTS = ["Rua Um, 1", "rua um, 1", '"Sala" 2', "C:\\casa", "NULL", " ", "São", "a\rb"]
PRICES = [
    *map(
        Decimal,
        ["1.50", "2.00", "3.99", "10.00", "25.10", "0.00", "-1.25", "99999999.99"],
    )
]
QUANTITIES = [1] * 12 + [2] * 6 + [3, 3, 4, 5, 9, 0, 0, -1, 2_000_000_000]
BAD_VALUES = {
    "source_order_id": ["x", "+1", " 1", "1.0", "9223372036854775808", "١"],
    "quantity": ["2147483648", "1e3", "-", "1\r"],
    "purchase_date": [
        "2025-02-30",
        "0000-01-01",
        "2025-1-01",
        "2025-01-01T",
        "1900-02-29",
    ],
    "price": ["1,50", "100000000", "1.234", ".5", "5."],
    "customer_code": ["SEVENCH"],
    "currency": ["\U0001f514" * 4],
}


def feed_line(**values: object) -> str:
    """Build a feed line, leaving unspecified fields empty."""
    return ";".join(
        "" if values.get(name) is None else str(values[name]) for name in FEED_COLUMNS
    )


def write_feed_file(path: Path, lines: list[str]) -> str:
    """Write a header followed by the given lines, with no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([";".join(FEED_COLUMNS), *lines]), encoding="utf-8")
    return str(path)


def write_dataset(dataset_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to Parquet in a dataset directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in schema.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


def read_dataset(dataset_dir: str) -> dict[str, list[dict]]:
    """Read each table in a dataset directory as a list of dicts."""
    return {
        name: pq.read_table(f"{dataset_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicate rows, dangling foreign keys and hot keys."""
    rng = random.Random(seed)

    def sample(values, skewed: bool = False):
        if rng.random() < 0.07:
            return None
        return values[0] if skewed and rng.random() < 1 / 3 else rng.choice(values)

    dates = [date(2025, 7, 20) + timedelta(days=6 * n) for n in range(14)]
    dates += [date(2025, 8, 11), date(2025, 9, 7), date(1, 1, 1), date(1582, 10, 10)]
    tax_ids = [f"{n:03}.1-0" for n in range(25)] + ["00110", "--"]
    column_generators = {
        "source_order_id": lambda: sample(range(1, 90)),
        "order_id": lambda: sample(range(1, 125), skewed=True),
        "customer_id": lambda: sample(range(1, 40), skewed=True),
        "product_id": lambda: sample(range(1, 18), skewed=True),
        "stock_id": lambda: sample(range(1, 24)),
        "sku": lambda: sample(SKUS, skewed=True),
        "tax_id": lambda: sample(tax_ids, skewed=True),
        "email": lambda: sample(
            [" ", "É@X.TEST", "é@x.test", " a@x.test", "A@X.TEST"] + [None] * 9
        ),
        "phone": lambda: sample(["(1) 23", "123", "none", "00110"] + [None] * 9),
        "quantity": lambda: sample(QUANTITIES),
        "currency": lambda: sample(["BRL"] * 8 + ["brl", "USD"]),
        "customer_code": lambda: sample(["C1", "ÉÉÉÉÉÉ"]),
        "status": lambda: sample(
            [PROCESSED] * 2 + [PENDING] * 3 + [None, "processado"]
        ),
        "delta": lambda: sample([1, 2, 5, 8, 20, 0, -3]),
    }
    type_generators = {
        "bigint": lambda: sample([1, 2, -3]),
        "date": lambda: sample(dates),
        "string": lambda: sample(TEXTS[:1] * 30 + TEXTS),
        MONEY: lambda: sample(PRICES),
    }

    def make_row(table: str, **overrides) -> dict:
        columns = SCHEMAS[table].items()
        generated = {
            name: column_generators.get(name, type_generators.get(dtype))()
            for name, dtype in columns
        }
        return generated | overrides

    def make_keyed_rows(table: str, count: int) -> list[dict]:
        ids = [1, *rng.sample(range(2, count + count // 5), count - 1)]
        return [make_row(table, **{next(iter(SCHEMAS[table])): key}) for key in ids]

    row_counts = {
        "customers": 30,
        "order_headers": 100,
        "products": 15,
        "order_items": 300,
        "stock": 20,
    }
    tables = {name: make_keyed_rows(name, count) for name, count in row_counts.items()}
    tables |= {
        name: make_keyed_rows(name, 200) for name in ("fulfilments", "purchases")
    }
    for product, sku in zip(tables["products"], [*SKUS[:13], None, None]):
        product["sku"] = sku
    for stock, sku in zip(
        tables["stock"], [*SKUS[:11], *SKUS[13:15], *SKUS[:5], SKUS[0], None]
    ):
        stock.update(sku=sku, quantity=sample([4, 8, 12, 15, 30, 0, -2]))

    staging = [
        make_row(
            "staging",
            batch_id=rng.randint(1, 4),
            source_order_id=sample(range(1, 110), skewed=True),
        )
        for _ in range(250)
    ]
    duplicates = [
        rng.choice(staging) | {"batch_id": rng.randint(1, 4)} for _ in range(60)
    ]
    tables["staging"] = staging + duplicates
    receipts = [
        make_row("stock_receipts", batch_id=rng.choice([5, 6, 10, 11]))
        for _ in range(90)
    ]
    tables["stock_receipts"] = receipts + receipts[:5]

    def make_line(**overrides) -> str:
        return feed_line(
            **make_row("staging", source_order_id=sample(range(70, 125))) | overrides
        )

    header = ";".join(FEED_COLUMNS)
    valid_lines = [make_line() for _ in range(40)]
    malformed_lines = [
        make_line(**{name: value})
        for name, values in BAD_VALUES.items()
        for value in values
    ]
    files = [
        (
            5,
            [
                header,
                *valid_lines,
                make_line(source_item_id="-0007", price="00000001.5"),
            ],
        ),
        (
            5,
            [
                make_line(),
                *malformed_lines,
                "",
                header,
                make_line() + ";",
                make_line()[:-1].rpartition(";")[0],
                "",
            ],
        ),
        (6, [header]),
        (
            10,
            [
                "",
                *(make_line() + "\r" for _ in range(50)),
                "\r",
                make_line() + "\r\r",
                *valid_lines[:9],
            ],
        ),
    ]
    tables["feed_lines"] = [
        {"file_id": file_id, "line_no": line_no, "batch_id": batch_id, "line": line}
        for file_id, (batch_id, lines) in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables

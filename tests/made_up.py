"""Test data generators. All orders, names and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import ORDER_FIELDS

START = datetime(2024, 2, 28, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_FIELDS = dict.fromkeys(ORDER_FIELDS, pa.string())
_TYPED_FIELDS = _STRING_FIELDS | {
    "quantity": pa.int32(),
    "unit_price": pa.float64(),
    "total_amount": pa.float64(),
    "order_timestamp": _TIMESTAMP_TYPE,
}
_LINEAGE_FIELDS = {"_ingest_ts": _TIMESTAMP_TYPE, "_source_file": pa.string()}
_EVOLVED_FIELDS = {"coupon_code": pa.string(), "gift_note": pa.string()}

FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "landed_at": _TIMESTAMP_TYPE, "body": pa.string()}
)
RAW_SCHEMA = pa.schema(
    {"ingest_no": pa.int64(), **_STRING_FIELDS, **_EVOLVED_FIELDS, **_LINEAGE_FIELDS}
)
CLEAN_SCHEMA = pa.schema({**_TYPED_FIELDS, **_LINEAGE_FIELDS})
REVISIONS_SCHEMA = pa.schema(
    {"revision_no": pa.int64(), **_TYPED_FIELDS, **_LINEAGE_FIELDS}
)


def timestamp_at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def make_raw_order(order_id: str | None, minute: float = 0, **changes: object) -> dict:
    """Build an order payload in the source system's format."""
    return {
        "order_id": order_id,
        "customer_name": "Ada",
        "product_name": "Kettle",
        "category": "Kitchen",
        "quantity": 2,
        "unit_price": 5.0,
        "total_amount": 10.0,
        "region": "Coast",
        "payment_method": "Card",
        "order_status": "PLACED",
        "order_timestamp": timestamp_at(minute).isoformat(),
    } | changes


def raw(
    ingest_no: int, order_id: str | None, minute: float = 0, **changes: object
) -> dict:
    """Build a Bronze row with its order and ingestion timestamps at ``minute``."""
    fields = make_raw_order(order_id, minute, **changes)
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return string_fields | {
        "ingest_no": ingest_no,
        "_ingest_ts": timestamp_at(minute),
        "_source_file": "f",
    }


def clean(order_id: str | None, minute: float = 0, **changes: object) -> dict:
    """Build a Silver row with its order and ingestion timestamps at ``minute``."""
    silver_fields = {
        "order_timestamp": timestamp_at(minute),
        "_ingest_ts": timestamp_at(minute),
        "_source_file": "f",
    }
    return make_raw_order(order_id) | silver_fields | changes


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def to_json_lines(*orders: dict) -> str:
    return "".join(json.dumps(order) + "\n" for order in orders)


# Strings that differ only in case, whitespace or Unicode normalization form, plus two that sort
# in opposite orders by code point and by UTF-16 code unit.
_NAMES = ["a", "A", " a", "a ", "", "  ", "é", "é", "～", "\U0001f381", "x" * 700]
_QUANTITY_TEXTS = [
    None,
    "",
    "0",
    "-1",
    "0.9",
    "2.9",
    " 3 ",
    "+2",
    "1e1",
    "two",
    "2147483648",
    "1d",
]
_AMOUNT_TEXTS = [
    None,
    "",
    " 7.5 ",
    "1.5E+01",
    "-0.0",
    "-5",
    "1,000",
    "NaN",
    "Infinity",
    "1e999",
]
_TIME_TEXTS = [
    None,
    "",
    "2024",
    "soon",
    "2023-02-29T10:00:00Z",
    "2024-02-29",
    " 2024-02-29T23:59:59.999999 ",
    "2024-02-29T05:30:00+05:30",
    "2024-02-28T23:58-04:00",
    "1969-12-31T23:52:30Z",
]
_MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "42",
    "null",
    "[{}]",
    "{a: 1}",
    '{"region": "cut',
    "{} {}",
    "{}",
]
_EDGE_CASE_FILE_NAMES = [
    "_hidden",
    ".hidden",
    "a b%20c",
    "in/side",
    "12:30",
    "é*[x]",
    "old.json.gz",
]
_EVOLVED_VALUES = {
    "points": [1, None, -7],
    "fee": [1, 2.5],
    "wrap": [True, False],
    "ship.to": [{"days": 2}, {}],
    "tags` x": [[], ["a", 1]],
    "mixed": ["1", 1, True],
    "never": [None],
}
# Per-field values that simulate upstream schema drift from the second day onward.
_DRIFTED_VALUES = {
    "quantity": ["3", 2.0, "two", None],
    "unit_price": [5, "5.0"],
    "total_amount": ["12.5", {"net": 10}, 7],
    "points": [1.5, 2**63 - 1, 2**63],
    "wrap": ["true", 1],
    "ship.to": [[], "home", {"days": 2}],
    "never": [3],
    "new": [1, 2.5],
}


class _HistoryGenerator:
    """Samples low-cardinality values so that ties, boundary cases and hot keys are common."""

    def __init__(self, rows: int, seed: int):
        self.rows = rows
        self.random = random.Random(seed)

    def pick(
        self, default: object, alternatives: list, probability: float = 0.3
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def arrival(self) -> datetime:
        day = self.random.choice([0, 1, 4])
        minute = self.random.choice([0, 5, 35, 1110, 1435])
        jitter = timedelta(microseconds=self.pick(0, [1, 299_999_999]))
        return timestamp_at(day * 1440 + minute) + jitter

    def order(self, order_id: str | None, arrival_ts: datetime) -> dict:
        delay = timedelta(
            minutes=self.pick(0, [-2, 5, 10, 15, 30, 1440, 30_000_000.5], 0.5)
        )
        return clean(
            order_id,
            customer_name=self.pick("Guest", _NAMES, 0.6),
            product_name=self.pick("Kettle", [None, *_NAMES], 0.6),
            category=self.pick("Kitchen", [None, *_NAMES[:3], *_NAMES[8:10]]),
            quantity=self.pick(2, [1, 3, 2**31 - 1], 0.1),
            unit_price=self.pick(5.0, [None, 0.0, 2.5, float("inf")], 0.1),
            total_amount=self.pick(10.0, [None, 0.0, -0.0, 7.25, -3.0, 10.0078125]),
            region=self.pick("Coast", [None, *_NAMES[:5]]),
            payment_method=self.pick("Card", [None, "Cash"]),
            order_status=self.pick("PLACED", [None, "CANCELLED", "cancelled"]),
            order_timestamp=arrival_ts - delay,
            _ingest_ts=arrival_ts,
            _source_file=self.pick("hot", [f"f{n}" for n in range(self.rows)], 0.7),
        )

    def repeated_id(self) -> str | None:
        return self.pick("hot", [None, *_NAMES, *map(str, range(self.rows // 3))], 0.67)

    def spoiled(self, order: dict) -> dict:
        return order | {
            "order_id": self.pick(order["order_id"], [None], 0.03),
            "customer_name": self.pick(order["customer_name"], [None], 0.1),
            "quantity": self.pick(order["quantity"], _QUANTITY_TEXTS),
            "unit_price": self.pick(5.0, _AMOUNT_TEXTS),
            "total_amount": self.pick(10.0, _AMOUNT_TEXTS),
            "order_timestamp": self.pick(
                order["order_timestamp"].isoformat(), _TIME_TEXTS
            ),
        }

    def clean_orders(self) -> list[dict]:
        orders = [self.order(str(i), self.arrival()) for i in range(self.rows)]
        for order, amount in zip(orders, ["nan", "inf", "-inf", "1e200"] * 2):
            order.update(total_amount=float(amount), region=amount, category=amount)
        return orders

    def order_revisions(self) -> list[dict]:
        revisions = [
            self.order(self.repeated_id(), self.arrival()) | {"revision_no": 3 * i - 50}
            for i in range(self.rows // 2)
        ]
        return revisions + revisions[::10]

    def raw_orders(self) -> list[dict]:
        rows = []
        for i, arrival_ts in enumerate(
            sorted(self.arrival() for _ in range(self.rows))
        ):
            order = self.spoiled(self.order(self.repeated_id(), arrival_ts))
            string_fields = {
                name: str(order[name])
                for name in ORDER_FIELDS
                if order[name] is not None
            }
            rows.append(
                order | string_fields | {"ingest_no": 2 * i, "gift_note": 'a "b"\nc'}
            )
        return self.random.sample(rows, len(rows))

    def line(self, arrival_ts: datetime) -> str:
        order = self.spoiled(self.order(self.repeated_id(), arrival_ts))
        field_names = self.random.sample(ORDER_FIELDS, self.pick(11, [10], 0.1))
        fields = {name: order[name] for name in field_names}
        for name, values in list(_EVOLVED_VALUES.items())[
            : 2 * (arrival_ts - START).days
        ]:
            fields[name] = self.random.choice(values)
        text = json.dumps(fields, ensure_ascii=self.pick(True, [False]))
        return self.pick(text, [f" {text}\t", f"{text} x", *_MALFORMED_LINES], 0.15)

    def order_files(self) -> list[dict]:
        files = []
        for i in range(self.rows // 4):
            arrival_ts, line_ending = self.arrival(), self.pick("\n", ["\r\n"])
            lines = [self.line(arrival_ts) for _ in range(self.random.randrange(7))]
            body = line_ending.join(lines) + self.pick(line_ending, [""])
            name = (
                _EDGE_CASE_FILE_NAMES[i]
                if i < len(_EDGE_CASE_FILE_NAMES)
                else f"{i}.json"
            )
            body = self.pick(body, [file["body"] for file in files[:3]] or [body])
            files.append({"file_name": name, "landed_at": arrival_ts, "body": body})
        return files

    def drifting_files(self) -> list[dict]:
        files = [
            {"file_name": "empty.json", "landed_at": timestamp_at(-1), "body": ""}
        ][: self.rows]
        for i in range(self.rows // 4):
            arrival_ts = self.arrival()
            order = {
                "REGION": 1,
                "points": 1,
                "wrap": True,
                "ship.to": {},
                "never": None,
            }
            order |= make_raw_order(
                self.repeated_id(), product_name=self.pick("Kettle", [None, *_NAMES])
            )
            if arrival_ts >= timestamp_at(1440):
                order |= {
                    name: self.pick(order.get(name), values)
                    for name, values in _DRIFTED_VALUES.items()
                }
            line = json.dumps(order)
            edge_case_lines = [
                line.replace('"quantity"', '"Quantity"'),
                '{"quantity": "first",' + line[1:],
            ]
            body = self.pick(line, [*edge_case_lines, line[:-1]], 0.15)
            files.append(
                {"file_name": f"{i}.json", "landed_at": arrival_ts, "body": body}
            )
        return files


def write_history(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write the history tables as Parquet, each with up to ``rows`` rows of edge-case data."""
    generator = _HistoryGenerator(rows, seed)
    tables = {
        "order_files": (generator.order_files(), FILES_SCHEMA),
        "drifting_files": (
            _HistoryGenerator(rows, seed).drifting_files(),
            FILES_SCHEMA,
        ),
        "raw_orders": (generator.raw_orders(), RAW_SCHEMA),
        "clean_orders": (generator.clean_orders(), CLEAN_SCHEMA),
        "order_revisions": (generator.order_revisions(), REVISIONS_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

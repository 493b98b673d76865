"""Small input tables for tests. All IDs, names and metrics are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from adwinnow.operators.fact import IMPORT_COLUMN_MAPPING
from adwinnow.sources import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(28,6)": pa.decimal128(18, 6),
    schemas.ACTION_LIST: pa.list_(
        pa.struct({"action_type": pa.string(), "value": pa.string()})
    ),
}
_SEQUENCE_COLUMNS = ("ingest_seq", "page_id", "response_id", "load_seq", "receipt_id")
_DEFAULTS = {
    "account_id": "007",
    "enabled": True,
    "fetch_day": "2025-11-20",
    "page_no": 1,
    **dict.fromkeys(("synced_at", "fetched_at", "loaded_at", "sent_at"), "2025-06-01"),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in schemas.TABLES:
        write_file(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def write_file(path: Path, table: str, rows: list[dict], start_seq: int = 1) -> None:
    """Write rows to Parquet with the table's schema, coercing date strings and decimal amounts."""
    schema = schemas.TABLES[table]
    assert all(set(row) <= set(schema) for row in rows), f"unknown columns for {table}"
    columns = {}
    for column, dtype in schema.items():
        default = _DEFAULTS.get(
            column, "" if (table, dtype) == ("raw_extract", "string") else None
        )
        values = [
            _coerce_value(
                row.get(column, seq if column in _SEQUENCE_COLUMNS else default), dtype
            )
            for seq, row in enumerate(rows, start=start_seq)
        ]
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


class LandingZone:
    """A landing directory that simulates incremental file arrival for one table."""

    def __init__(self, parent: Path, table: str) -> None:
        self.folder = parent / "landing"
        self.table = table
        self.rows = 0
        self.folder.mkdir()

    def deliver(self, *rows: dict) -> str:
        write_file(self.folder / "_arriving", self.table, list(rows), self.rows + 1)
        self.rows += len(rows)
        (self.folder / "_arriving").rename(self.folder / f"{self.rows}.parquet")
        return str(self.folder)

    def among(self, data_dir: str) -> dict[str, str]:
        """Return table paths under ``data_dir``, using the landing directory for this table."""
        table_paths = {name: f"{data_dir}/{name}.parquet" for name in schemas.TABLES}
        return {**table_paths, self.table: str(self.folder)}


def _coerce_value(value, dtype: str):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def ad_day(name, day, spend=None, revenue=None, **more) -> dict:
    """Build an ``ad_daily`` row. Pass additional columns by their fact table names."""
    row = {
        "ad_id": "1",
        "ad_name": name,
        "date": day,
        "spend": spend,
        "revenue": revenue,
        **more,
    }
    return {
        IMPORT_COLUMN_MAPPING.get(column, column): value
        for column, value in row.items()
    }


def entries(text: str) -> list[dict]:
    """Parse 'type=value, type=value' into an action list."""
    pairs = (entry.split("=") for entry in text.split(", "))
    return [
        {"action_type": action_type, "value": value} for action_type, value in pairs
    ]


def page(*records: dict, **more) -> dict:
    return {"body": json.dumps({"data": records, "paging": {}}), **more}


def make_winner_row(name, label, **more) -> dict:
    """Build a row for the winner queue, history or alert receipts table."""
    return {"ad_name": name, "winner_type": label, **more}

"""Helpers for building small test tables and comparing query results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filings.layout import NAMESPACES
from tallyhouse.schemas import MONEY, TABLES
from tallyhouse.sources.statement_files import (
    CODE_PAGE,
    HEADER_FILE,
    LINE_FILE,
    FileKind,
)
from tallyhouse.sources.tables import DataFrameTables

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(19, 4),
}

# Maps DuckDB type names to Spark's where they differ. Integer width is ignored in comparisons.
_SPARK_TYPES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    **dict.fromkeys(("int", "integer", "hugeint"), "bigint"),
}

# Default values for columns that a test does not set. All values are synthetic.
DEFAULTS = {
    "batches": {
        "received_at": datetime(2024, 5, 15, 9),
        "user_name": "clerk",
        "staged": True,
    },
    "raw_headers": {
        "batch_id": 1,
        "entity_id": "E1",
        "period": "202403",
        "statement_no": "W1",
        "date_from": "01.03.2024",
        "date_to": "31.03.2024",
        "issued_on": "02.04.2024",
        "client_name": "Client",
        "tax_id": "PL111",
    },
    "raw_lines": {
        "batch_id": 1,
        "line_no": "1",
        "entity_id": "E1",
        "period": "202403",
        "statement_no": "W1",
        "operation_date": "04.03.2024",
        "currency": "PLN",
        "amount": "10",
        "description": "goods",
        "sender_code": "OWN",
        "receiver_code": "FAR",
    },
    "entities": {
        "entity_id": "E1",
        "tax_id": "PL0000000001",
        "entity_name": "Company",
        "country_code": "PL",
        "province": "Province",
        "county": "County",
        "commune": "Commune",
        "street": "Street",
        "house_no": "1",
        "city": "City",
        "postcode": "00-001",
        "office_code": "0001",
    },
    "accounts": {"account_no": "1" * 26},
    "balances": {"entity_id": "E1"},
    "addresses": {"tax_id": "PL111", "city": "Town", "street": "Road"},
    "client_register": {"client_id": 1, "client_name": "Client", "tax_id": "PL111"},
    "posted_statements": {
        "statement_id": 1,
        "client_id": 1,
        "entity_id": "E1",
        "period": "202403",
        "statement_no": "W1",
        "date_from": date(2024, 3, 1),
        "date_to": date(2024, 3, 31),
        "issued_on": date(2024, 4, 2),
    },
    "posted_lines": {
        "statement_id": 1,
        "description": "goods",
        "sender_code": "OWN",
        "receiver_code": "FAR",
        "amount": 10,
        "currency": "PLN",
        "operation_date": date(2024, 3, 4),
    },
    "report_requests": {
        "requested_at": datetime(2024, 6, 1),
        "entity_id": "E1",
        "period": "202403",
    },
    "sent_filings": {
        "sent_at": datetime(2024, 6, 1),
        "entity_id": "E1",
        "period": "202403",
        "correction_no": 0,
    },
}

# Reference tables against which a batch of default rows passes validation.
DICTIONARIES = {
    "entities": [{}, {"entity_id": "e2", "tax_id": "0000000002"}],
    "accounts": [
        {"code": "OWN"},
        {"code": "FAR", "account_no": "2" * 26},
        {"code": "own2 ", "account_no": "9" * 26},
    ],
    "addresses": [{}],
    "balances": [{"opening": 1000}, {"entity_id": "e2", "opening": 50}],
    "report_versions": [
        {"report_type": "BANK", "from_period": "202301", "handler_name": "v3"}
    ],
}

Rows = Iterable[Mapping[str, object]]


def complete(table_name: str, row: Mapping[str, object]) -> dict[str, object]:
    """Return a full row for the table, filling missing columns with defaults."""
    values = {**DEFAULTS.get(table_name, {}), **row}
    assert set(values) <= set(TABLES[table_name].columns)
    full_row = {}
    for field in TABLES[table_name].fields:
        value = values.get(field.name, None if field.nullable else "")
        is_money = field.type == MONEY and value is not None
        full_row[field.name] = Decimal(str(value)) if is_money else value
    return full_row


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    return pa.Table.from_pylist([complete(table_name, row) for row in rows], schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl
    )


def make_tables(spark: SparkSession, **rows: Rows) -> DataFrameTables:
    """Build all tables in memory, leaving unspecified tables empty."""
    return DataFrameTables(
        {name: make_dataframe(spark, name, rows.get(name, [])) for name in TABLES}
    )


def write_export_folder(folder: Path, rows: Mapping[str, Rows]) -> str:
    """Write all tables to an export folder as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_sequential_ids(id_column: str, rows: Rows) -> list[dict[str, object]]:
    """Return the rows with `id_column` defaulting to the 1-based row number."""
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def make_file_bytes(kind: FileKind, rows: Rows) -> bytes:
    """Serialize the rows as a tab-delimited source file with a header row."""
    names = [field.name for field in kind.fields]
    records = [[complete(kind.table.name, row)[name] for name in names] for row in rows]
    return "".join("\t".join(record) + "\r\n" for record in [names, *records]).encode(
        CODE_PAGE
    )


def make_pending_batch(
    batch_id: int, amounts: Iterable[object] = (10,), **key: str
) -> dict[str, object]:
    """Build a pending `batches` row with one statement of `amounts` (default: E1, March 2024)."""
    lines = [
        {**key, "line_no": str(n), "amount": str(amount)}
        for n, amount in enumerate(amounts)
    ]
    return {
        "batch_id": batch_id,
        "staged": False,
        "header_file": make_file_bytes(HEADER_FILE, [key]),
        "line_file": make_file_bytes(LINE_FILE, lines),
    }


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the result as tuples sorted in ascending order, nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def parse_xml_tree(xml: str | bytes) -> tuple:
    """Parse a document or fragment into nested (tag, children or text) with an independent parser."""
    if isinstance(xml, str):
        xmlns_attrs = " ".join(
            f'xmlns:{prefix}="{uri}"' for prefix, uri in NAMESPACES.items()
        )
        return _element_to_tuple(
            ElementTree.fromstring(f"<section {xmlns_attrs}>{xml}</section>")[0]
        )
    return _element_to_tuple(ElementTree.fromstring(xml))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, folder: str, check_all_columns: bool = True
) -> None:
    """Assert that the result has the same column types and rows as the DuckDB query.

    If `check_all_columns` is false, only the columns returned by the SQL are compared.
    Two empty results prove nothing, so they pass only if the `entities` table is empty too.
    """
    cursor = connect_duckdb(folder).execute(sql)
    columns = [description[0] for description in cursor.description]
    if check_all_columns:
        assert result.columns == columns
    types = {
        name: _normalize_type(dtype) for name, dtype in result.dtypes if name in columns
    }
    assert types == {
        name: _normalize_type(str(dtype)) for name, dtype, *_ in cursor.description
    }
    expected = Counter(map(_normalize_row, cursor.fetchall()))
    actual = Counter(
        _normalize_row([row[name] for name in columns]) for row in result.collect()
    )
    assert (list(expected - actual)[:3], list(actual - expected)[:3]) == ([], [])
    assert actual or not cursor.execute("FROM entities").fetchall()


def get_final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _element_to_tuple(element: ElementTree.Element) -> tuple:
    tag = element.tag
    for prefix, uri in NAMESPACES.items():
        tag = tag.replace(f"{{{uri}}}", f"{prefix}:")
    return tag, [_element_to_tuple(child) for child in element] or element.text or ""


def _normalize_type(type_name: str) -> str:
    """Normalize a type name for comparison, keeping decimal scale but dropping precision."""
    return re.sub(r"\d+,", "", _SPARK_TYPES.get(type_name.lower(), type_name.lower()))


def _normalize_row(row: Iterable[object]) -> tuple:
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )

"""Warehouse table definitions: the tables from `schemas`, plus job metadata and log tables."""

from __future__ import annotations

from tallyhouse import schemas
from tallyhouse.schemas import MONEY_TOTAL, Field, Table

_MONTH_FIELDS = (Field("entity_id"), Field("period"))
_SENDER_FIELDS = (Field("user_name"), Field("host_name", nullable=True))
_BATCH_ID = Field("batch_id", "bigint", nullable=True)
# A batch's inbox drop and the time its manifest was written. Null for batches that were copied in.
_DROP = Field("drop", nullable=True)
_NOTED_AT = Field("noted_at", "timestamp", nullable=True)
_FILE_FIELDS = (_BATCH_ID, Field("file_kind"))
_REPLACED_LOAD_ID = Field("replaced_load_id", "bigint")

APPEND_PARTITION = Field("added_at", "bigint")
LOAD_PARTITION = Field("load_id", "bigint")
# The period as a partition value; 0 for rows whose period is missing or not a calendar month.
MONTH_PARTITION = Field("month", "int")

# Totals and source delivery of each month written by a load. Copied months have no delivery.
POSTED_MONTHS = Table(
    "posted_months",
    (
        *_MONTH_FIELDS,
        _BATCH_ID,
        Field("statement_count", "bigint"),
        Field("line_count", "bigint"),
        Field("debits", MONEY_TOTAL),
        Field("credits", MONEY_TOTAL),
        _DROP,
    ),
)

# The sender accounts on each month's lines. The month is null for lines without a statement.
MONTH_SENDERS = Table("month_senders", (*_MONTH_FIELDS, Field("sender_code")))

# Validation result per delivery and posting run (see `Judgement.verdicts`), with the run's load id.
VERDICTS = Table(
    "verdicts",
    (
        *POSTED_MONTHS.fields,
        _NOTED_AT,
        Field("fault", "int", nullable=True),
        Field("dropped_lines", "bigint"),
        Field("judged_by", "bigint"),
    ),
)

REPLACED_MONTHS = Table("replaced_months", (*_MONTH_FIELDS, _REPLACED_LOAD_ID))

# A closing balance is a sum of amounts, so it is stored with higher precision than one amount.
BALANCES = Table(
    "balances",
    (*schemas.BALANCES.fields[:2], Field("closing", MONEY_TOTAL, nullable=True)),
)

# The files staged by a load. One malformed record makes `is_readable` false for the whole batch.
STAGED_FILES = Table(
    "staged_files",
    (
        *_FILE_FIELDS,
        Field("is_readable", "boolean"),
        _DROP,
        _NOTED_AT,
        Field("received_at", "timestamp_ntz"),
        *_SENDER_FIELDS,
    ),
)

REPLACED_FILES = Table("replaced_files", (*_FILE_FIELDS, _REPLACED_LOAD_ID))

# Records that could not be staged, with their raw bytes. A missing file is logged as record 0.
QUARANTINE = Table(
    "quarantine",
    (
        *_FILE_FIELDS,
        Field("record_no", "bigint"),
        Field("byte_count", "bigint"),
        Field("reason"),
        Field("column_name", nullable=True),
        Field("content", "binary", nullable=True),
    ),
    key=("batch_id", "file_kind", "record_no"),
)

ERROR_EVENTS = Table(
    "error_events",
    (
        Field("event_id"),
        _BATCH_ID,
        Field("fault", "int"),
        Field("message", width=100),
        Field("logged_at", "timestamp_ntz"),
        *_SENDER_FIELDS,
    ),
    key=("event_id",),
)

ERROR_DETAILS = Table(
    "error_details",
    (Field("event_id", parent="error_events"), Field("detail")),
    key=("event_id", "detail"),
)

# Filing history, with each month's source delivery at the time of filing.
FILED_MONTHS = Table(
    "filed_months",
    (
        *_MONTH_FIELDS,
        Field("correction_no", "int"),
        _BATCH_ID,
        _DROP,
        Field("created_at", "timestamp_ntz"),
        Field("file_path"),
    ),
    key=("entity_id", "period", "correction_no"),
)

# Tables whose appends are visible immediately, because they need no multi-table commit.
PLAIN_TABLES = (
    schemas.ENTITIES,
    schemas.ACCOUNTS,
    schemas.ADDRESSES,
    schemas.REPORT_VERSIONS,
    schemas.REPORT_REQUESTS,
    schemas.SENT_FILINGS,
    schemas.CLIENT_REGISTER,
    QUARANTINE,
    ERROR_EVENTS,
    ERROR_DETAILS,
    FILED_MONTHS,
)
_PARTITIONED_BY_LOAD = (
    schemas.RAW_HEADERS,
    schemas.RAW_LINES,
    STAGED_FILES,
    REPLACED_FILES,
    BALANCES,
    POSTED_MONTHS,
    MONTH_SENDERS,
    REPLACED_MONTHS,
    VERDICTS,
)
# Statement month, number and batch are denormalized onto lines, so ledger reads need no join.
_PARTITIONED_BY_LOAD_AND_MONTH = (
    schemas.POSTED_STATEMENTS.plus(_BATCH_ID),
    schemas.POSTED_LINES.plus(
        *_MONTH_FIELDS, Field("statement_no", nullable=True), _BATCH_ID
    ),
)

WAREHOUSE_TABLES = {
    table.name: table
    for table in (*PLAIN_TABLES, *_PARTITIONED_BY_LOAD, *_PARTITIONED_BY_LOAD_AND_MONTH)
}
PARTITIONS = {
    **{table.name: (LOAD_PARTITION, APPEND_PARTITION) for table in PLAIN_TABLES},
    **{table.name: (LOAD_PARTITION,) for table in _PARTITIONED_BY_LOAD},
    **{
        table.name: (LOAD_PARTITION, MONTH_PARTITION)
        for table in _PARTITIONED_BY_LOAD_AND_MONTH
    },
}

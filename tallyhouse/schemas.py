"""Central definitions of every table's columns, widths, primary keys and foreign keys.

These definitions supply the schemas for Parquet reads, and drive input file parsing and the
constraint audit. The library never infers a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"
FILED_MONEY = "decimal(29,2)"

# Identifies one company's month: the unit that is loaded, replaced and filed.
MONTH_KEY = ["entity_id", "period"]
# Join key between a staged line and its header.
STATEMENT_KEY = ["batch_id", "entity_id", "period", "statement_no"]


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is in characters; `parent` is the foreign key's target table."""

    name: str
    type: str = "string"
    width: int | None = None
    nullable: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. `key` lists the columns that should uniquely identify a row."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def plus(self, *fields: Field) -> Table:
        """Return a copy of this definition with `fields` appended."""
        return Table(self.name, self.fields + fields, self.key)


# One row per delivery; a higher id means a later delivery. A `staged` batch has its records in
# the two raw tables, while a pending batch has them only in its files.
BATCHES = Table(
    "batches",
    (
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("user_name"),
        Field("host_name", nullable=True),
        Field("staged", "boolean"),
        Field("header_file", "binary", nullable=True),
        Field("line_file", "binary", nullable=True),
    ),
    key=("batch_id",),
)

# Staged header records, one per client statement, as strings in the file's column order.
RAW_HEADERS = Table(
    "raw_headers",
    (
        Field("batch_id", "bigint"),
        Field("entity_id", width=10),
        Field("period", width=6),
        Field("statement_no", width=5),
        Field("date_from", width=10),
        Field("date_to", width=10),
        Field("issued_on", width=10),
        Field("client_name", width=100),
        Field("tax_id", width=20),
        Field("form_code", width=20),
        Field("office_code", width=20),
        Field("schema_version", width=20),
    ),
)

# Staged line records, as strings in the file's column order.
RAW_LINES = Table(
    "raw_lines",
    (
        Field("batch_id", "bigint"),
        Field("line_no", width=10),
        Field("entity_id", width=10),
        Field("period", width=6),
        Field("statement_no", width=5),
        Field("operation_date", width=10),
        Field("currency", width=10),
        Field("amount", width=20),
        Field("description", width=100),
        Field("sender_code", width=20),
        Field("receiver_code", width=20),
        Field("counterparty_name", width=100),
        Field("counterparty_tax_id", width=20),
    ),
)

# The reporting companies and their tax office codes.
ENTITIES = Table(
    "entities",
    (
        Field("entity_id", width=4),
        Field("tax_id", width=20),
        Field("entity_name", width=100),
        Field("country_code", width=2),
        Field("country", width=40),
        Field("province", width=40),
        Field("county", width=40),
        Field("commune", width=40),
        Field("street", width=40),
        Field("house_no", width=10),
        Field("flat_no", width=40),
        Field("city", width=40),
        Field("postcode", width=6),
        Field("office_code", width=5),
    ),
    key=("entity_id",),
)

# Default values for a new entity's missing address columns.
ENTITY_DEFAULTS = {
    "country_code": "PL",
    "country": "Polska",
    "province": "Mazowieckie",
    "county": "Warszawa",
    "commune": "Warszawa",
    "city": "Warszawa",
}

# Maps the short codes used in lines to bank account numbers.
ACCOUNTS = Table(
    "accounts",
    (Field("code", width=10), Field("account_no", width=26)),
    key=("code",),
)

# An entity's balance before its first stored line and after its last.
BALANCES = Table(
    "balances",
    (
        Field("entity_id", width=4, parent="entities"),
        Field("opening", MONEY, nullable=True),
        Field("closing", MONEY, nullable=True),
    ),
    key=("entity_id",),
)

# Client addresses. A client cannot be registered without an address.
ADDRESSES = Table(
    "addresses",
    (Field("tax_id", width=20), Field("city", width=30), Field("street", width=30)),
    key=("tax_id",),
)

# Every client name and tax id seen on a statement, with the address at that time.
CLIENT_REGISTER = Table(
    "client_register",
    (
        Field("client_id", "bigint"),
        Field("client_name", width=100),
        Field("address", width=210),
        Field("tax_id", width=20, parent="addresses"),
    ),
    key=("client_id",),
)

# Each report version's first effective period and the handler that generates it.
REPORT_VERSIONS = Table(
    "report_versions",
    (
        Field("report_type", width=20),
        Field("from_period", width=6),
        Field("handler_name", width=150),
    ),
    key=("report_type", "from_period"),
)

# Stored statements. The date range is inclusive at both ends.
POSTED_STATEMENTS = Table(
    "posted_statements",
    (
        Field("statement_id", "bigint"),
        Field("client_id", "bigint", parent="client_register"),
        Field("entity_id", width=4, parent="entities"),
        Field("period", width=6),
        Field("statement_no", width=20),
        Field("date_from", "date"),
        Field("date_to", "date"),
        Field("issued_on", "date"),
    ),
    key=("statement_id",),
)

# Stored lines, with ids in load order. The sender is the entity's own account, regardless of the
# direction of the payment.
POSTED_LINES = Table(
    "posted_lines",
    (
        Field("line_id", "bigint"),
        Field("statement_id", "bigint", parent="posted_statements"),
        Field("description", width=100),
        Field("sender_code", width=10, parent="accounts"),
        Field("receiver_code", width=10, parent="accounts"),
        Field("amount", MONEY),
        Field("currency", width=10),
        Field("operation_date", "date"),
        Field("booked_category", nullable=True),
    ),
    key=("line_id",),
)

# Report requests. A request may appear more than once, always as an exact duplicate.
REPORT_REQUESTS = Table(
    "report_requests",
    (
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("report_type", nullable=True),
        Field("entity_id", nullable=True),
        Field("period"),
        Field("output_kind", nullable=True),
    ),
)

# Filings submitted to the tax office before this library was adopted, or outside of it.
SENT_FILINGS = Table(
    "sent_filings",
    (
        Field("filing_id", "bigint"),
        Field("sent_at", "timestamp_ntz"),
        Field("entity_id", width=4),
        Field("period", width=6),
        Field("correction_no", "int"),
        Field("batch_id", "bigint", nullable=True),
    ),
    key=("filing_id",),
)

TABLES = {
    table.name: table
    for table in (
        BATCHES,
        RAW_HEADERS,
        RAW_LINES,
        ENTITIES,
        ACCOUNTS,
        BALANCES,
        ADDRESSES,
        CLIENT_REGISTER,
        REPORT_VERSIONS,
        POSTED_STATEMENTS,
        POSTED_LINES,
        REPORT_REQUESTS,
        SENT_FILINGS,
    )
}

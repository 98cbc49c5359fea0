"""The format of delivered files: code page 1250, tab-separated, CRLF, no quoting.

The first record holds column names and is ignored. Fields are mapped by position, and the last
one extends to the end of the record.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.schemas import RAW_HEADERS, RAW_LINES, Field, Table

RECORD_DELIMITER = "\r\n"
CODE_PAGE = "windows-1250"

# Bytes with no character mapping in the code page.
_UNDEFINED_BYTES = ("81", "83", "88", "90", "98")
_CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
# Spark supports the code page only with this setting, which is read when an expression is built.
_JVM_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"
_charset_lock = Lock()


@dataclass(frozen=True)
class FileKind:
    """A batch file type (header or line) and its target staging table."""

    name: str
    table: Table

    @property
    def fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.table.fields if field.name != "batch_id")


HEADER_FILE = FileKind("header", RAW_HEADERS)
LINE_FILE = FileKind("line", RAW_LINES)
ALL_FILE_KINDS = (HEADER_FILE, LINE_FILE)


def parse_records(records: DataFrame, kind: FileKind) -> DataFrame:
    """Decode each record's `content`, split it into staging columns and validate their widths.

    A bad record is tagged with the first matching `reason` and retains its raw bytes. For
    `too_wide`, `column_name` is the first column that exceeds its width.
    """
    reason = (
        F.when(F.isnull("text"), "bad_byte")
        .when(F.col("text").rlike(_CONTROL_CHARACTER), "control_character")
        .when(F.size("fields") < len(kind.fields), "too_few_fields")
        .when(F.isnotnull("column_name"), "too_wide")
    )
    return (
        _with_decoded_text(records)
        .withColumn("fields", evaluate_once(F.split("text", "\t", len(kind.fields))))
        .withColumn("column_name", _first_oversized_column(kind))
        .withColumn("reason", reason)
        .selectExpr(
            "batch_id",
            f"'{kind.name}' AS file_kind",
            "record_no",
            "reason",
            "if(reason = 'too_wide', column_name, NULL) AS column_name",
            "if(reason IS NULL, NULL, content) AS content",
            *(
                f"get(fields, {index}) AS {field.name}"
                for index, field in enumerate(kind.fields)
            ),
        )
    )


def select_valid_rows(conformed: DataFrame, kind: FileKind) -> DataFrame:
    """Return the records accepted by `parse_records` as staging table rows."""
    return conformed.filter(F.isnull("reason")).select(*kind.table.columns)


def bad_records(conformed: DataFrame) -> DataFrame:
    """Return the records rejected by `parse_records` as quarantine rows."""
    return conformed.filter(F.isnotnull("reason")).select(
        "batch_id",
        "file_kind",
        "record_no",
        F.length("content").cast("bigint").alias("byte_count"),
        "reason",
        "column_name",
        "content",
    )


def _with_decoded_text(records: DataFrame) -> DataFrame:
    """Add the decoded `text` column, which is null if the record contains an undefined byte."""
    has_bad_byte = F.expr(
        " OR ".join(f"contains(content, X'{byte}')" for byte in _UNDEFINED_BYTES)
    )
    conf = records.sparkSession.conf
    with _charset_lock:
        previous_value = conf.get(_JVM_CHARSETS_SETTING)
        conf.set(_JVM_CHARSETS_SETTING, "true")
        try:
            return records.withColumn(
                "text", F.when(~has_bad_byte, F.decode("content", CODE_PAGE))
            )
        finally:
            conf.set(_JVM_CHARSETS_SETTING, previous_value)


def _first_oversized_column(kind: FileKind) -> Column:
    cases = " ".join(
        f"WHEN length(get(fields, {index})) > {field.width} THEN '{field.name}'"
        for index, field in enumerate(kind.fields)
    )
    return F.expr(f"CASE {cases} END")

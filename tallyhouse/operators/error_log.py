"""The error log: one event per rejected batch and one detail row per violation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.validation import Fault, ValidationResult
from tallyhouse.sources.warehouse import Warehouse

MESSAGES = {
    Fault.UNREADABLE_FILE: "A file is missing or has records that cannot be read",
    Fault.NO_HEADERS: "The header file has no statements",
    Fault.SEVERAL_ENTITIES: "The headers name more than one entity",
    Fault.SEVERAL_PERIODS: "The headers name more than one month",
    Fault.UNKNOWN_ENTITY: "The entity is not a reporting company",
    Fault.OPEN_PERIOD: "The month had not ended when the batch was received",
    Fault.REPEATED_NUMBER: "A statement number occurs more than once",
    Fault.HEADER_WITHOUT_LINES: "A statement has no lines",
    Fault.UNKNOWN_SENDER: "A sender code is not a known account",
    Fault.UNKNOWN_RECEIVER: "A receiver code is not a known account",
    Fault.UNSTORABLE_VALUE: "A date or amount cannot be read, or a client has no address",
}


def log_errors(warehouse: Warehouse, result: ValidationResult) -> None:
    """Log each rejected batch's first fault, skipping any that are already logged.

    Event ids are derived from the batch and fault, so the same rejection always has the same id.
    Events are written first to avoid orphan detail rows.
    """
    event_id = F.format_string("%d/%d", "batch_id", "fault")
    message = F.get(F.lit([MESSAGES[fault] for fault in Fault]), "fault")
    events = result.verdicts.filter(F.isnotnull("fault")).withColumns(
        {"event_id": event_id, "message": message, "logged_at": F.col("received_at")}
    )
    warehouse.append_once("error_events", events)
    warehouse.append_once(
        "error_details", result.offenders().withColumn("event_id", event_id)
    )


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return all error details joined to their events."""
    return warehouse["error_events"].join(warehouse["error_details"], "event_id")

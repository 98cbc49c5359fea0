"""Tests for batch validation (first fault with details) and constraint audits (all violations)."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tallyhouse.operators.constraints import audit_tables
from tallyhouse.operators.error_log import MESSAGES, log_errors, read_log
from tallyhouse.operators.validation import Fault, StagedBatches, validate_batches
from tallyhouse.sources.warehouse import Warehouse
from tests.support import DICTIONARIES, rows_of, make_tables

LABEL = "Podm:E1 / NUM:W1 / MIES:202403"
SECOND_STATEMENT = {"statement_no": "W2"}

# Each case is one batch: (headers, lines, expected first fault, expected error log details).
CASES = {
    "sound": ([{}], [{}], None, []),
    "other spelling": ([{"entity_id": "e1 "}], [{"statement_no": "w1 "}], None, []),
    "stray unreadable line": (
        [{}],
        [{}, {**SECOND_STATEMENT, "amount": "?", "period": "x"}],
        None,
        [],
    ),
    "date outside the range": ([{}], [{"operation_date": "1.1.2020"}], None, []),
    "no rows": ([], [], Fault.NO_HEADERS, ["0 rows in raw_headers"]),
    "lines only": (
        [],
        [{"sender_code": "?"}],
        Fault.NO_HEADERS,
        ["0 rows in raw_headers"],
    ),
    "two entities": (
        [{}, {"entity_id": "zz"}],
        [],
        Fault.SEVERAL_ENTITIES,
        ["E1", "ZZ"],
    ),
    "two periods": ([{}, {"period": ""}], [{}], Fault.SEVERAL_PERIODS, ["", "202403"]),
    "unknown entity": ([{"entity_id": "zz"}], [{}], Fault.UNKNOWN_ENTITY, ["ZZ"]),
    "open period": ([{"period": "202405"}] * 2, [], Fault.OPEN_PERIOD, ["202405"]),
    "repeated number": (
        [{}, {}, SECOND_STATEMENT],
        [],
        Fault.REPEATED_NUMBER,
        [f"{LABEL}  / Ile razy:2"],
    ),
    "header without lines": (
        [{}, SECOND_STATEMENT],
        [SECOND_STATEMENT],
        Fault.HEADER_WITHOUT_LINES,
        [LABEL],
    ),
    "both codes": (
        [{}],
        [{"sender_code": "a", "receiver_code": "b"}],
        Fault.UNKNOWN_SENDER,
        ["A"],
    ),
    "stray code": (
        [{}],
        [{}, {**SECOND_STATEMENT, "receiver_code": ""}],
        Fault.UNKNOWN_RECEIVER,
        [""],
    ),
    "no address": (
        [{"tax_id": "x"}],
        [{}],
        Fault.UNSTORABLE_VALUE,
        ["no address for X"],
    ),
    "unreadable values": (
        [{"issued_on": ""}],
        [{"amount": "1e3"}, {"operation_date": "soon"}],
        Fault.UNSTORABLE_VALUE,
        [f"{LABEL} / unreadable dates:2 amounts:1"],
    ),
}
BATCH_IDS = {name: batch_id for batch_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def judgement(spark):
    def make_staged_rows(index):
        return [
            {**row, "batch_id": BATCH_IDS[name]}
            for name in CASES
            for row in CASES[name][index]
        ]

    batches = [{"batch_id": batch_id} for batch_id in BATCH_IDS.values()]
    tables = make_tables(
        spark,
        **DICTIONARIES,
        batches=batches,
        raw_headers=make_staged_rows(0),
        raw_lines=make_staged_rows(1),
    )
    return validate_batches(StagedBatches.of(tables), tables)


@pytest.fixture(scope="module")
def outcomes(judgement):
    details_by_batch = defaultdict(list)
    for batch_id, detail in rows_of(judgement.offenders(), "batch_id", "detail"):
        details_by_batch[batch_id].append(detail)
    faults = rows_of(judgement.verdicts, "batch_id", "fault")
    return {batch_id: (fault, details_by_batch[batch_id]) for batch_id, fault in faults}


@pytest.mark.parametrize("name", CASES)
def test_reports_first_fault_with_details(outcomes, name):
    assert outcomes[BATCH_IDS[name]] == CASES[name][2:]


def test_log_errors_is_idempotent(spark, judgement, tmp_path):
    warehouse = Warehouse.new(spark, str(tmp_path))
    for _ in range(2):
        log_errors(warehouse, judgement)
    assert rows_of(
        read_log(warehouse), "batch_id", "message", "user_name", "detail"
    ) == [
        (BATCH_IDS[name], MESSAGES[fault], "clerk", detail)
        for name, (_, _, fault, details) in CASES.items()
        for detail in details
    ]


def test_fault_messages_are_unique_and_within_length_limit():
    assert len({MESSAGES[fault] for fault in Fault}) == len(Fault)
    assert max(map(len, MESSAGES.values())) <= 100


def test_audit_checks_constraints_not_enforced_by_parquet(spark):
    tables = make_tables(
        spark,
        **DICTIONARIES,
        client_register=[{}, {"client_name": None}],
        posted_statements=[{"entity_id": "e1", "period": "2024031"}],
        posted_lines=[{"line_id": 5, "sender_code": None}],
    )
    assert rows_of(audit_tables(tables)) == [
        ("client_register", "1", "client_id", "repeated_key"),
        ("client_register", "1", "client_id", "repeated_key"),
        ("client_register", "1", "client_name", "null"),
        ("posted_lines", "5", "sender_code", "null"),
        ("posted_statements", "1", "entity_id", "no_parent"),
        ("posted_statements", "1", "period", "too_wide"),
    ]

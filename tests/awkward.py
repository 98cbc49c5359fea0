"""Small edge-case tables that still conform to the declared schemas.

All data is synthetic, including the deliberately malformed files and strings.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.sources.statement_files import HEADER_FILE, LINE_FILE
from tests.support import make_file_bytes, with_sequential_ids

ENTITIES = ["E1", "e2", "0007", "Ż/%", "_a.b ", "", "NONE"]
CODES = ["OWN", "own2 ", "FAR", "Źle", "", "HUB", "A" * 11]
TAX_IDS = ["PL111", "111", "pl222 ", "Č3", "ŁX44", "", " 5", "9"]
NAMES = ["Client", "client  ", "Łódź & Syn", " Client", "", 'a<b>:"c"/d\\n']
PERIODS = ["202311", "202312", "202402", "202403"]
INVALID_PERIODS = ["", "2024-3", "202313", "175212", "2023 ", "2023a"]
DESCRIPTIONS = [
    "goods",
    "",
    "  ",
    " a & b <c> ]]> ",
    "one\rtwo\nthree",
    "Żółć €",
    "0012",
    "null",
]
STORED_DESCRIPTIONS = [
    *DESCRIPTIONS,
    "bell\x07 nul\x00 \uffff \U0001f4b6 \x85",
    "</tns:WyciagWiersz>\r\n<tns:Salda>",
    "\t\\n" + "long: " * 700,
]
AMOUNTS = ["10", "-2,675", "1 234,56", "1,234.56", "1.234,5", "+.5", "7.", "0"]
AMOUNTS += ["-0.00005", "1.23455"]
INVALID_AMOUNTS = [
    "",
    "1e3",
    "1,234,567",
    "--1",
    ".",
    "10\n",
    "1000000000000000",
    "1\xa0000",
]
STORED_AMOUNTS = [
    "10",
    "10",
    "10",
    "-10",
    "0",
    "2.675",
    "-0.004",
    "50000",
    "-120000.5",
    "2500",
]
DATES = [
    "04.03.2024",
    "20240229",
    "2024-03-4",
    "4/3/2024 ",
    "1.1.1753",
    "31.12.9999",
    "2024.12/31",
]
INVALID_DATES = [
    "",
    "31.02.2024",
    "2024.3.4",
    "14032024",
    "31.12.1752",
    "4000.01.01",
    "20240304\n",
]
FAULTS = [None] * 14 + [
    "no_headers",
    "two_entities",
    "two_periods",
    "unknown_entity",
    "open_period",
    "repeated_number",
    "lonely_header",
    "bad_sender",
    "bad_receiver",
    "long_receiver",
    "bad_amount",
    "bad_date",
    "no_address",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        **_make_dictionaries(rng),
        **_make_posted_tables(rng),
        **_make_deliveries(rng),
        **_make_requests(rng),
    }


def make_skewed_tables(num_rows: int = 80_000) -> dict[str, list[dict]]:
    """Return the edge-case tables plus a statement, staged batch and file that need splitting."""
    tables = make_edge_case_tables()
    tables["posted_statements"].append({"statement_id": 100})
    tables["posted_lines"] += [
        {
            "line_id": 10_000 + n,
            "statement_id": 100,
            "amount": n / 100 if n % 999 else n,
        }
        for n in range(num_rows)
    ]
    output_kinds = enumerate((None, "headers", "details"), 1000)
    tables["report_requests"] += [
        {"request_id": n, "output_kind": kind} for n, kind in output_kinds
    ]
    # Half of these lines are duplicates of a single line.
    lines = [
        {"line_no": str(n % 2 * n), "amount": f"{n % 2 * n},5"} for n in range(num_rows)
    ]
    tables["raw_headers"].append({"batch_id": 1000})
    tables["raw_lines"] += [{**line, "batch_id": 1000} for line in lines]
    header_file = make_file_bytes(HEADER_FILE, [{}])
    line_file = make_file_bytes(LINE_FILE, lines)
    pending_batch = {"staged": False, "header_file": header_file}
    tables["batches"] += [
        {"batch_id": 1000},
        {"batch_id": 1001, **pending_batch, "line_file": line_file},
        {"batch_id": 1002, **pending_batch, "line_file": line_file + b"cut sh"},
    ]
    return tables


def _vary_case_and_padding(rng: Random, text: str, width: int) -> str:
    return rng.choice([text, text.lower(), text.upper(), text.rstrip(), text + " "])[
        :width
    ]


def _make_dictionaries(rng: Random) -> dict[str, list[dict]]:
    entities = [
        {
            "entity_id": entity,
            "tax_id": rng.choice(TAX_IDS),
            "entity_name": rng.choice(STORED_DESCRIPTIONS),
            "street": rng.choice(STORED_DESCRIPTIONS),
            "flat_no": rng.choice(["", " ", "4", " 5"]),
        }
        for entity in ENTITIES
    ]
    openings = [
        ("E1", 100),
        ("E1", 100),
        ("E1", -5),
        ("e2", None),
        ("", "0.5"),
        ("Ż/%", None),
    ]
    openings += [("Ż/%", 7), ("GONE", 1), ("e1", 3), ("NONE", "-999999999999999.9999")]
    clients = [
        {
            "client_name": rng.choice(NAMES),
            "tax_id": rng.choice([*TAX_IDS, "nowhere", "NOWHERE ", "lost"]),
            "address": rng.choice(["Town,ul.Road,ul.2", " Town ", ",ul."]),
        }
        for _ in range(20)
    ]
    versions = [
        ("BANK", "202301", "old"),
        ("bank ", "202312", "new"),
        ("VAT", "202402", "new"),
    ]
    return {
        "entities": entities,
        "accounts": [
            {"code": code, "account_no": f"0{rng.randrange(5)}&"} for code in CODES
        ],
        "balances": [
            {"entity_id": entity, "opening": opening} for entity, opening in openings
        ],
        "addresses": [
            {
                "tax_id": tax_id,
                "city": " Town ",
                "street": rng.choice([" Road ", "", "x" * 120]),
            }
            for tax_id in TAX_IDS
        ],
        "client_register": with_sequential_ids("client_id", clients),
        "report_versions": [
            {"report_type": report_type, "from_period": period, "handler_name": handler}
            for report_type, period, handler in versions
        ],
    }


def _make_posted_tables(rng: Random) -> dict[str, list[dict]]:
    def random_date() -> date:
        return date(2023, 11, 1) + timedelta(rng.randrange(150))

    statements = [
        {
            "client_id": rng.randrange(1, 24),
            "entity_id": rng.choice([*ENTITIES[:-1], "E1", "E1", "E1", "e1", "GONE"]),
            "period": rng.choice(PERIODS * 5 + INVALID_PERIODS),
            "statement_no": rng.choice(
                ["10", "2", "w1", "W1 ", "Ż", "", "\U0001f4b6", "Ａ"]
            ),
            "date_from": (start := random_date()),
            "date_to": start + timedelta(rng.randrange(-3, 15)),
        }
        for _ in range(70)
    ]
    lines = [
        {
            "statement_id": rng.randrange(4, 75),
            "description": rng.choice(STORED_DESCRIPTIONS),
            "sender_code": rng.choice([*CODES[:3], "HUB", "own", "?"]),
            "receiver_code": rng.choice([*CODES, "HUB", "HUB", "HUB", "OWN", "far"]),
            "amount": rng.choice(STORED_AMOUNTS),
            "currency": rng.choice(["PLN"] * 8 + ["pln", "PLN ", "", "EUR"]),
            "operation_date": random_date(),
            "booked_category": rng.choice([None, None, "rent", "fees", ""]),
        }
        for _ in range(900)
    ]
    mirrored_lines = [
        {
            **line,
            "statement_id": rng.randrange(4, 75),
            "sender_code": line["receiver_code"],
            "receiver_code": line["sender_code"],
            "amount": "-10",
            "operation_date": line["operation_date"] + timedelta(rng.randrange(-4, 5)),
        }
        for line in lines[:60] * 5
    ]
    max_amount_lines = [
        {"statement_id": 9, "amount": "999999999999999.9999", "currency": "XXL"}
    ]
    split_payments = [
        {"statement_id": 9, "amount": "7500", "currency": currency}
        for currency in ("pln", "zł")
    ]
    return {
        "posted_statements": with_sequential_ids("statement_id", statements),
        "posted_lines": with_sequential_ids(
            "line_id",
            lines + lines[:30] * 2 + mirrored_lines + max_amount_lines + split_payments,
        ),
    }


def _make_batch(rng: Random, fault: str | None) -> tuple[list[dict], list[dict]]:
    entity = "ZZZZ" if fault == "unknown_entity" else rng.choice(ENTITIES[:-1])
    period = (
        "202405"
        if fault == "open_period"
        else rng.choice(PERIODS * 3 + INVALID_PERIODS)
    )

    def make_key(number: str) -> dict[str, str]:
        parts = {
            "entity_id": (entity, 10),
            "period": (period, 6),
            "statement_no": (number, 5),
        }
        return {
            name: _vary_case_and_padding(rng, *part) for name, part in parts.items()
        }

    def make_header(number: str) -> dict[str, str]:
        return {
            **make_key(number),
            **{
                name: rng.choice(DATES)
                for name in ("date_from", "date_to", "issued_on")
            },
            "client_name": _vary_case_and_padding(
                rng, rng.choice([*NAMES, "New"]), 100
            ),
            "tax_id": _vary_case_and_padding(rng, rng.choice(TAX_IDS), 20),
            "schema_version": rng.choice(["", "1.0\t\t"]),
        }

    def make_line(number: str) -> dict[str, str]:
        return {
            **make_key(number),
            "line_no": rng.choice(
                ["1", "2", "10", "002", "", "x", "-1", "3 ", "9999999999"]
            ),
            "operation_date": rng.choice(DATES),
            "amount": rng.choice(AMOUNTS),
            "description": rng.choice(DESCRIPTIONS),
            "sender_code": _vary_case_and_padding(rng, rng.choice(CODES), 20),
            "receiver_code": _vary_case_and_padding(rng, rng.choice(CODES), 20),
            "counterparty_tax_id": rng.choice(TAX_IDS),
        }

    numbers = rng.sample(["1", "01", "10", "w1", "ż", ""], rng.randrange(1, 4))
    headers = [make_header(number) for number in numbers]
    lines = [
        make_line(number) for number in numbers for _ in range(rng.randrange(1, 5))
    ]
    orphan_fields = {
        "amount": rng.choice(INVALID_AMOUNTS + AMOUNTS),
        "operation_date": "never",
    }
    lines += [lines[0], {**make_line("lost"), **orphan_fields}][: rng.randrange(3)]
    extra_headers = {
        "two_entities": [
            {**make_header("7"), "entity_id": rng.choice(["NONE", "!", "Żz"])}
        ],
        "two_periods": [{**make_header("7"), "period": rng.choice(["201001", "x"])}],
        "repeated_number": [
            headers[0],
            make_header(numbers[0]),
            make_header(numbers[-1]),
        ],
        "lonely_header": [make_header("7"), make_header("8")],
    }
    extra_lines = {
        "bad_sender": [
            {**make_line("lost"), "sender_code": "own3", "receiver_code": "FA"}
        ],
        "bad_receiver": [
            {**make_line(numbers[0]), "receiver_code": code}
            for code in ("FAIR", "fair")
        ],
        "long_receiver": [{**make_line(numbers[0]), "receiver_code": "A" * 12}],
        "bad_amount": [
            {**make_line(numbers[0]), "amount": text} for text in INVALID_AMOUNTS
        ],
        "bad_date": [
            {**make_line(numbers[0]), "operation_date": text} for text in INVALID_DATES
        ],
    }
    header_overrides = {
        "bad_date": {"issued_on": "soon"},
        "no_address": {"tax_id": "nowhere"},
    }
    headers[0] = {**headers[0], **header_overrides.get(fault, {})}
    headers = [] if fault == "no_headers" else headers + extra_headers.get(fault, [])
    return headers, lines + extra_lines.get(fault, [])


def _make_deliveries(rng: Random) -> dict[str, list[dict]]:
    staged = [_make_batch(rng, fault) for fault in FAULTS * 2]
    staged += [(headers[::-1], lines[::-1]) for headers, lines in staged[10:17]]
    staged += [(staged[0][0], staged[0][1] * 2), ([], [])]
    files = [
        (make_file_bytes(HEADER_FILE, headers), make_file_bytes(LINE_FILE, lines))
        for headers, lines in (
            _make_batch(rng, fault) for fault in FAULTS + [None] * 14
        )
    ]
    header_file, line_file = files[0]
    files += [
        (None, line_file),
        (header_file, None),
        (None, None),
        (b"", line_file),
        (header_file, b""),
        (b"\r\n", b"names only"),
        (header_file[:-2], line_file[:-2]),
        (
            b"\xef\xbb\xbf\x81\x01" + header_file,
            b"\r\n" + line_file.split(b"\r\n", 1)[1],
        ),
        (header_file + b"\r\n", line_file + b"1\t2"),
        (
            header_file + b"\x01\x98\r\r\n\x1f\r\n",
            line_file.replace(b"PLN", b"P" * 5000, 1),
        ),
        (header_file.decode("cp1250").encode("utf-16"), line_file + b"\t" * 40),
    ]
    batch_ids = rng.sample(range(-5, 500), len(staged) + len(files))
    batches = [{"batch_id": batch_id} for batch_id in batch_ids[: len(staged)]]
    batches += [
        {
            "batch_id": batch_id,
            "staged": False,
            "header_file": header_file,
            "line_file": line_file,
        }
        for batch_id, (header_file, line_file) in zip(batch_ids[len(staged) :], files)
    ]
    for batch in batches:
        batch["user_name"] = rng.choice(["clerk", "Clerk", 'ż "x"'])
        batch["host_name"] = rng.choice([None, "desk.invalid"])
        batch["received_at"] = datetime(2024, 5, 1) - timedelta(
            microseconds=rng.randrange(2)
        )
    # Batch 999 was never received, so its orphan rows must not affect any validation result.
    batch_rows = [*zip(batch_ids, staged), (999, _make_batch(rng, "bad_sender"))]
    return {
        "batches": batches,
        "raw_headers": [
            {**row, "batch_id": batch_id}
            for batch_id, (rows, _) in batch_rows
            for row in rows
        ],
        "raw_lines": [
            {**row, "batch_id": batch_id}
            for batch_id, (_, rows) in batch_rows
            for row in rows
        ],
    }


def _make_requests(rng: Random) -> dict[str, list[dict]]:
    requests = [
        {
            "requested_at": datetime(2024, 3, 31)
            + timedelta(minutes=10 * rng.randrange(24), microseconds=rng.randrange(2)),
            "report_type": rng.choice(
                [None, "BANK", "bank  ", "Bank", "VAT", "", "other"]
            ),
            "entity_id": rng.choice(
                [None, "GONE"]
                + [_vary_case_and_padding(rng, entity, 10) for entity in ENTITIES]
            ),
            "period": rng.choice(
                PERIODS * 4 + INVALID_PERIODS + ["999912", "202403\n", "202403 "]
            ),
            "output_kind": rng.choice(
                [None, "xml", "Headers ", "DETAILS", " details", "pdf"]
            ),
        }
        for _ in range(220)
    ]
    requests = with_sequential_ids("request_id", requests)
    sent_filings = [
        {
            "entity_id": rng.choice([*ENTITIES, "e1", "GONE"]),
            "period": rng.choice(PERIODS),
        }
        for _ in range(12)
    ]
    sent_filings = with_sequential_ids("filing_id", sent_filings)
    return {"report_requests": requests + requests[:25], "sent_filings": sent_filings}

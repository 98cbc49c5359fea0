"""Test secret detection against a Python regex reference. All credentials are fake."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from tallyhouse.llm.credentials import find_secrets
from tallyhouse.llm.queries import secret_spans
from tests.llm.support import documents, make_edge_case_documents

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0/" * 5
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 20),
    "hex": ("()([0-9a-f]+)", 24),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span(2))
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_finds_high_confidence_spans_at_code_point_offsets(spark):
    fragments = (
        "Token",
        "password",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "🙂",
        "\n",
        "AKIA",
        "abc",
    )
    fragments += (
        "0123456789ab",
        "ABCDEFGH",
        FAKE_ACCESS_KEY_ID,
        "token=token = abcdefgh",
    )
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ] + make_edge_case_documents()
    rows += [(400, "é secret=0123456789abcdef01234567 " * 5000), (401, "f" * 200_000)]
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.secrets if not span.is_linked))
        for row in find_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )


def test_low_confidence_spans_require_nearby_related_match_in_same_scope(spark):
    cases = {
        f"just {FAKE_SECRET_KEY}": [],
        "user=olga and see https://db.example.test": [],
        "pwd=abc": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 256}{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 257}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        "[a]\nuser=olga\n[b]\npwd=abc": [],
        "[a]\nuser=olga\npwd=abc": [("account", "olga"), ("pass", "abc")],
        "pg://olga:h!nt@example.test:54/x": [
            ("pass", "h!nt"),
            ("endpoint", "example.test:54"),
        ],
        "host: example.test token=madeup": [
            ("endpoint", "example.test"),
            ("assign", "madeup"),
        ],
    }
    texts = list(cases)
    actual = {
        texts[row.doc_id]: [
            (span.kind, texts[row.doc_id][span.start : span.end])
            for span in row.secrets
        ]
        for row in find_secrets(documents(spark, enumerate(texts))).collect()
    }
    assert actual == cases


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "🙂 Token = 'madeup' secret=short": "assign:2:17",
        f"api_key={FAKE_ACCESS_KEY_ID}": "assign:0:28,access:8:28",
        f"{FAKE_ACCESS_KEY_ID}TOKEN={'0' * 24}": "access:0:25,assign:20:50,hex:26:50",
        None: "",
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in actual] == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]


def test_spans_are_not_linked_across_rows_with_same_id(spark):
    actual = find_secrets(
        documents(spark, [(1, FAKE_ACCESS_KEY_ID), (1, f" {FAKE_SECRET_KEY}")])
    ).collect()
    assert sorted(len(row.secrets) for row in actual) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []

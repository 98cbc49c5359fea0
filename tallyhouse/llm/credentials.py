"""Detect secrets by linking the parts of a credential, using only built-in Spark functions.

Strong matches, such as a password assignment, are reported on their own. Others are weak: a user
name, a host or a 40-character Base64 string is usually harmless. A weak candidate is reported only
if an interval join finds a complementary match nearby in the same *scope*, which is a paragraph or
a section of a config file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_id, text_or_empty
from tallyhouse.scratch import materialize


class CredentialRule(NamedTuple):
    """Detection rule for one kind of credential part.

    `pattern` is matched leftmost without overlaps and ends with its only capture group, the value.
    Values shorter than `shortest` are then dropped. A rule with `partners` is weak and requires a
    match of one of those kinds nearby. Every match contains one of the substrings in `clues`, which
    serve as a prefilter to skip other texts.
    """

    kind: str
    pattern: str
    shortest: int = 1
    partners: tuple[str, ...] = ()
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = "([A-Za-z0-9+/_.=-]+)"
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/]"

STRONG_RULES = (
    CredentialRule(
        "assign",
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("access", "(AKIA[A-Z0-9]+)", 20, clues=("AKIA",)),
    CredentialRule("hex", "([0-9a-f]{24,})"),
)
WEAK_RULES = (
    CredentialRule(
        "account",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|app)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        shortest=3,
        partners=("assign", "hex", "key", "pass"),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "key",
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))"
        f"(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])(?={_BASE64}*[0-9+/])({_BASE64}+)",
        partners=("access", "account"),
    ),
    CredentialRule(
        "pass",
        rf"(?i)(?:(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?|pin){_ASSIGNMENT_PATTERN}"
        rf"""|://[^\s/:@]{{1,64}}:(?=[^\s/@]{{1,256}}@))([^\s"'@,;]+)""",
        shortest=3,
        partners=("access", "account", "endpoint"),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "endpoint",
        rf"(?i)(?:://(?:[^\s/@]{{1,321}}@)?|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"([a-z0-9][a-z0-9.-]*+(?::[0-9]{1,5})?)(?!://)",
        shortest=3,
        partners=("assign", "access", "pass"),
        clues=_ASSIGNMENT_OPERATORS,
    ),
)
_SCOPE_BREAK_RULE = CredentialRule("break", r"(\n[\t\r ]*(?=[\n\[]))")
_HITS_SCHEMA = "array<struct<part: int, advance: int, matched: int, length: int>>"


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[CredentialRule] = (*STRONG_RULES, *WEAK_RULES),
    max_gap: int = 256,
) -> DataFrame:
    """Return `doc_id` and `secrets`, a list of spans, for every input row.

    A span is (`kind`, `start`, `end`, `is_linked`, `match_start`). It covers the matched value, in
    zero-based code points with an exclusive end; the full match, including a prefix like `token=`,
    begins at `match_start`. Spans are sorted by start and then by position in `rules`; spans of
    different kinds may overlap. `is_linked` marks a weak match, which has a partner at most
    `max_gap` code points away.

    Texts are scanned in full regardless of length, and null or empty texts have no secrets. Rows
    with a null or duplicate id are scanned independently. Empty input produces empty output.
    """
    # Materialize so that the generated row ids stay stable across task retries.
    scanned_df = materialize(
        _scan_matches(docs_df, rules).withColumn("row", F.monotonically_increasing_id())
    )
    candidates_df = _locate_candidates(scanned_df, rules)
    is_weak = _lookup_by_rule([bool(rule.partners) for rule in rules])
    reported_df = candidates_df.filter(~is_weak).unionByName(
        _join_nearby_candidates(
            candidates_df.filter(is_weak), candidates_df, rules, max_gap
        )
    )
    span = F.struct(
        "kind", "start", "end", is_weak.alias("is_linked"), "match_start"
    ).alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "part", span)))["span"]
    secrets_df = reported_df.groupBy("row").agg(sorted_spans.alias("secrets"))
    return scanned_df.join(secrets_df, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _lookup_by_rule(values: list) -> Column:
    return F.get(F.lit(values), "part")


def _scan_matches(docs_df: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return each text's `hits`: the `advance` from the previous match, and match/value lengths."""

    def extract_values(rule: CredentialRule, should_scan: Column) -> Column:
        return F.when(should_scan, F.regexp_extract_all("text", F.lit(rule.pattern), 1))

    def extract_hits(index: int, rule: CredentialRule) -> Column:
        # No built-in returns all match offsets, so derive them from segments ending at each match.
        segments = F.regexp_extract_all(
            "text", F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
        )
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        arrays = {
            "stretch": segments,
            "match": matches,
            "value": F.col(f"values_{index}"),
        }
        hits = F.transform(
            F.arrays_zip(*(array.alias(name) for name, array in arrays.items())),
            lambda hit: F.struct(
                F.lit(index), *(F.length(hit[name]) for name in arrays)
            ),
        )
        return F.when(has_values(index), hits.cast(_HITS_SCHEMA)).otherwise(
            F.array().cast(_HITS_SCHEMA)
        )

    def has_values(index: int) -> Column:
        return F.size(f"values_{index}") > 0

    texts_df = docs_df.select(document_id(), text_or_empty())
    texts_df = texts_df.withColumns(
        {
            f"values_{index}": extract_values(
                rule, reduce(or_, map(F.col("text").contains, rule.clues))
            )
            for index, rule in enumerate(rules)
        }
    )
    weak_match_flags = [
        has_values(index) for index, rule in enumerate(rules) if rule.partners
    ]
    scope_breaks = extract_values(
        _SCOPE_BREAK_RULE, reduce(or_, weak_match_flags, F.lit(False))
    )
    all_hits = F.concat(
        *(extract_hits(*item) for item in enumerate([*rules, _SCOPE_BREAK_RULE]))
    )
    texts_df = texts_df.withColumn(f"values_{len(rules)}", scope_breaks)
    return texts_df.select("doc_id", all_hits.alias("hits"))


def _locate_candidates(
    scanned_df: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per candidate, with its `start`, `end` and `scope`."""
    hits_df = scanned_df.select("row", F.posexplode("hits")).select(
        "row", "pos", "col.*"
    )
    end = F.sum("advance").over(Window.partitionBy("row", "part").orderBy("pos"))
    is_break = F.col("part") == len(rules)
    return (
        hits_df.repartition("row")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("matched"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("row").orderBy("start")),
        )
        .filter(
            ~is_break
            & (F.col("length") >= _lookup_by_rule([rule.shortest for rule in rules]))
        )
        .withColumn("kind", _lookup_by_rule([rule.kind for rule in rules]))
        .select("row", "scope", "part", "kind", "start", "end", "match_start")
    )


def _join_nearby_candidates(
    weak_df: DataFrame,
    candidates_df: DataFrame,
    rules: Sequence[CredentialRule],
    max_gap: int,
) -> DataFrame:
    """Keep weak candidates with a nearby partner. Bin the interval join to limit comparisons."""

    def explode_bins(margin: int) -> Column:
        first = F.col("start") - margin
        last = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(first / (max_gap + 1)), F.floor(last / (max_gap + 1)))
        )

    left_df = weak_df.withColumn("cell", explode_bins(0)).alias("own")
    right_df = candidates_df.withColumn("cell", explode_bins(max_gap)).alias("other")
    partner_conditions = (
        (F.col("own.part") == index) & F.col("other.kind").isin(*rule.partners)
        for index, rule in enumerate(rules)
        if rule.partners
    )
    join_conditions = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in ("row", "scope", "cell")
        ),
        F.col("other.start") - max_gap <= F.col("own.end"),
        F.col("own.start") <= F.col("other.end") + max_gap,
        # A value matched by two rules must not count as its own partner.
        F.col("own.start") != F.col("other.start"),
        reduce(or_, partner_conditions, F.lit(False)),
    ]
    return left_df.join(right_df, join_conditions, "left_semi").drop("cell").distinct()

"""Assembles sections into documents, each held as a sequence of rows rather than a single value."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.filings import layout, sections
from tallyhouse.filings.figures import Scope, control_count, filing_figures
from tallyhouse.filings.layout import FILING_KEY
from tallyhouse.functions.xml import end_tag, start_tag
from tallyhouse.operators.skew import ROWS_PER_SLICE, RangeSlicer, add_row_numbers
from tallyhouse.operators.views import FILING_ORDER
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources import paths
from tallyhouse.sources.documents import write_documents
from tallyhouse.sources.tables import Tables

FRAGMENT_ORDER = ["section_no", *FILING_ORDER]

_OPENING, _BALANCES, _LINES, _CLOSING = range(4)


def assemble_filings(
    targets: DataFrame,
    tables: Tables,
    created_at: datetime,
    scope: Scope,
    lines_per_part: int = ROWS_PER_SLICE,
    in_parts: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Build one document per target, including months with no lines.

    `targets` holds distinct months of known entities, optionally with a `correction_no`. Returns
    one row per filing, and the fragments whose `fragment_xml` forms the documents when sorted by
    `FRAGMENT_ORDER`. If `in_parts` is set, a large filing's fragments are each assigned a `part`.
    """
    spark = targets.sparkSession
    targets = materialize(sections.with_correction_no(targets).select(*FILING_KEY))
    lines, figures = run_concurrently(
        spark,
        partial(sections.shown_lines, tables.of_months(targets), FILING_KEY),
        partial(filing_figures, targets, tables, scope),
    )
    lines = lines.withColumn("section_no", F.lit(_LINES))

    def build_slicer_if_needed() -> RangeSlicer | None:
        needs_slicer = in_parts or scope is Scope.MONTHLY
        return (
            RangeSlicer(lines, MONTH_KEY, FRAGMENT_ORDER, lines_per_part)
            if needs_slicer
            else None
        )

    count_lines = partial(materialize, control_count(figures.totals, lines))
    filings, slicer = run_concurrently(spark, count_lines, build_slicer_if_needed)

    label_col = "statement_no"
    if scope is Scope.MONTHLY:
        label_col = "line_position"
        lines = add_row_numbers(lines, label_col, MONTH_KEY, FILING_ORDER, slicer)
    lines = sections.with_line_texts(lines, label_col)
    non_line_sections = _build_non_line_sections(
        filings, figures.balances, tables["entities"], created_at
    )
    fragments = lines.unionByName(non_line_sections, allowMissingColumns=True)
    return filings, slicer.add_slice(fragments, "part") if in_parts else fragments


def fragment_xml() -> Column:
    """Return the XML for a fragment row produced by `assemble_filings`."""
    return F.coalesce("section_xml", sections.line_xml())


def write_filings(
    targets: DataFrame,
    tables: Tables,
    created_at: datetime,
    folder: str,
    scope: Scope = Scope.CUMULATIVE,
    lines_per_part: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Write one file per target under `folder`, overwriting any existing file.

    Returns one row per file with its month key, `correction_no`, `row_count` and `file_path`.
    """
    filings, fragments = assemble_filings(
        targets, tables, created_at, scope, lines_per_part
    )
    named_fragments = fragments.withColumn("name", layout.file_name())
    # Use the XML text as a sort tiebreaker when an entity has multiple balance sections.
    write_documents(
        named_fragments, folder, [*FRAGMENT_ORDER, "section_xml"], fragment_xml()
    )
    base_path = paths.qualify_path(targets.sparkSession, folder).removeprefix("file:")
    file_path = F.concat(F.lit(f"{base_path}/"), layout.file_name())
    return filings.select(*FILING_KEY, "row_count", file_path.alias("file_path"))


def _build_non_line_sections(
    filings: DataFrame, balances: DataFrame, entities: DataFrame, created_at: datetime
) -> DataFrame:
    """Build the fragments that precede and follow each filing's lines."""

    def to_fragments(
        df: DataFrame, section_no: int, *xml_cols: Column | str
    ) -> DataFrame:
        xml = F.concat_ws("\n", *xml_cols).alias("section_xml")
        return df.select(*FILING_KEY, F.lit(section_no).alias("section_no"), xml)

    headers = sections.xml_entity(sections.xml_header(filings, entities, created_at))
    prologue = F.lit(
        f"{layout.DECLARATION}\n{start_tag(layout.ROOT, layout.ROOT_ATTRIBUTES)}"
    )
    return (
        to_fragments(
            headers,
            _OPENING,
            prologue,
            "heading_xml",
            "entity_xml",
            sections.account_xml(),
        )
        .union(to_fragments(balances, _BALANCES, sections.balance_xml()))
        .union(
            to_fragments(
                filings, _CLOSING, sections.control_xml(), F.lit(end_tag(layout.ROOT))
            )
        )
    )

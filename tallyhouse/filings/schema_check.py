"""Validates written filings against an XML schema without loading whole documents into memory.

Each section is validated separately to locate errors. Section order and cardinality are validated
on a skeleton: the document with every line but the first removed. If the schema declares only the
root element, each line is validated in turn inside the skeleton.
"""

from __future__ import annotations

import shutil
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings import layout
from tallyhouse.filings.reader import (
    extract_line_element,
    uri_to_path,
    scan_fragments,
    extract_sections,
)
from tallyhouse.functions.text import REPORT_TEXT_WIDTH
from tallyhouse.functions.xml import start_tag
from tallyhouse.operators.skew import join_summary
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import paths

_OTHER_SECTIONS = {
    "heading": layout.HEADING,
    "entity": layout.ENTITY,
    "account": layout.ACCOUNT,
    "balances": layout.BALANCES,
    "control": layout.CONTROL,
}
# Elements that the schema allows to be blank but that consumers expect to be populated.
_EXPECTED_IN_LINES = ("tns:NumerWiersza", "tns:NazwaPodmiotu", "tns:OpisOperacji")
_EXPECTED_IN_ENTITY = (
    "etd:PelnaNazwa",
    "etd:NrDomu",
    "etd:Miejscowosc",
    "etd:KodPocztowy",
)


def validate_filings(
    spark: SparkSession,
    folder: str,
    schema_files: Sequence[str] = layout.BUNDLED_SCHEMA,
) -> DataFrame:
    """Return `is_valid`, `problems`, `invalid_lines`, `first_invalid_line` and `warnings` per file.

    `schema_files` lists the main schema followed by its imports. `problems` lists the section types
    that failed validation. It is `structure` when the sections are valid but the document is not,
    for example because one is missing, or when the schema cannot identify the invalid section.

    `warnings` lists conditions that the layout allows but that should be reviewed before
    submission: `blank_entity_text`, `no_account`, `no_balance`, `several_balances`,
    `empty_balance`, `blank_line_text` and `long_line_text`.
    """
    xsd_path = _distribute_schema(spark, schema_files)
    by_section = _declares_sections(schema_files[0])
    fragments = scan_fragments(spark, folder).withColumn(
        "is_first", F.col("record_no") == 0
    )
    head_tail_aggs = [
        F.max(F.when(F.col("is_first"), F.col("text"))).alias("head"),
        F.max(F.when(~F.col("is_first") & ~F.col("has_line"), F.col("text"))).alias(
            "tail"
        ),
    ]
    # After the first fragment, keep any content outside the line element so that it fails validation.
    line = F.when(F.col("is_first"), extract_line_element()).otherwise(F.col("text"))
    if by_section:
        sections, line_document = _OTHER_SECTIONS, _with_namespaces(line)
    else:
        fragments = join_summary(
            fragments, fragments.groupBy("file_path").agg(*head_tail_aggs), "file_path"
        )
        prologue = F.substring_index("head", f"<{layout.LINE}", 1)
        sections, line_document = {}, F.concat_ws("", prologue, line, "tail")

    def has_invalid_section(tag: str) -> Column:
        return F.exists(
            extract_sections(tag),
            lambda xml: _is_invalid(_with_namespaces(xml), xsd_path),
        )

    is_invalid_line = F.when(
        F.col("has_line"), _is_invalid(line_document, xsd_path)
    ).otherwise(False)
    first_non_line_record = F.min(F.when(~F.col("has_line"), F.col("record_no")))
    file_results = (
        fragments.withColumn(
            "bad_line", F.when(is_invalid_line, F.col("record_no") + 1)
        )
        .groupBy("file_path")
        .agg(
            *head_tail_aggs,
            *(
                F.bool_or(has_invalid_section(tag)).alias(name)
                for name, tag in sections.items()
            ),
            *(
                F.bool_or(condition).alias(name)
                for name, condition in _line_warnings().items()
            ),
            F.count_if("has_line").alias("all_lines"),
            F.count("bad_line").alias("invalid_lines"),
            F.min("bad_line").alias("first_invalid_line"),
            (first_non_line_record < F.max("record_no")).alias("has_stray_end_tag"),
        )
    )
    # An invalid skeleton makes every line fail, so the per-line results are inconclusive.
    has_line_results = F.lit(by_section) | (F.col("invalid_lines") < F.col("all_lines"))
    section_problems = _join_true_condition_names(
        {name: F.col(name) for name in sections}
        | {"lines": has_line_results & (F.col("invalid_lines") > 0)}
    )
    is_invalid_skeleton = F.col("has_stray_end_tag") | _is_invalid(
        F.concat_ws("", "head", "tail"), xsd_path
    )
    problems = F.coalesce(section_problems, F.when(is_invalid_skeleton, "structure"))
    warnings = _head_warnings() | {name: F.col(name) for name in _line_warnings()}
    return file_results.withColumn("problems", problems).select(
        *layout.parse_filing_key("file_path"),
        uri_to_path("file_path").alias("file_path"),
        F.col("problems").isNull().alias("is_valid"),
        "problems",
        F.when(has_line_results, F.col("invalid_lines"))
        .otherwise(0)
        .alias("invalid_lines"),
        F.when(has_line_results, F.col("first_invalid_line")).alias(
            "first_invalid_line"
        ),
        _join_true_condition_names(warnings).alias("warnings"),
    )


def _head_warnings() -> dict[str, Column]:
    def count_elements(tag: str) -> Column:
        return F.regexp_count("head", F.lit(rf"<{tag}[\s/>]"))

    balance_count = count_elements(layout.BALANCES)
    opening_balance_tag = next(iter(layout.BALANCE_LEAVES))
    return {
        "blank_entity_text": _has_blank_element(F.col("head"), _EXPECTED_IN_ENTITY),
        # The account section and its nested account number share the same tag.
        "no_account": count_elements(layout.ACCOUNT) < 2,
        "no_balance": balance_count == 0,
        "several_balances": balance_count > 1,
        "empty_balance": count_elements(opening_balance_tag) < balance_count,
    }


def _line_warnings() -> dict[str, Column]:
    unescaped = F.regexp_replace(extract_line_element(), r"&#?\w+;", "?")
    return {
        "blank_line_text": _has_blank_element(
            extract_line_element(), _EXPECTED_IN_LINES
        ),
        "long_line_text": unescaped.rlike(f">[^<]{{{REPORT_TEXT_WIDTH + 1}}}"),
    }


def _has_blank_element(xml: Column, tags: Sequence[str]) -> Column:
    return xml.rlike(rf"<(?:{'|'.join(tags)})(?:\s[^>]*?)?(?:/>|>\s*</)")


def _join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def _declares_sections(schema_file: str) -> bool:
    declared_names = {
        element.get("name") for element in ElementTree.parse(schema_file).getroot()
    }
    return all(
        tag.split(":")[1] in declared_names
        for tag in (*_OTHER_SECTIONS.values(), layout.LINE)
    )


def _distribute_schema(spark: SparkSession, schema_files: Sequence[str]) -> str:
    """Make the schema and its imports available to executors and return the schema's path.

    The validator resolves imports only from local files, so unless the shared folder is mounted
    locally, the files are shipped to each executor's working directory.
    """
    folder = paths.qualify_path(spark, new_scratch_path(spark, "schema"))
    schema_name = Path(schema_files[0]).name
    if not folder.startswith("file:"):
        for file in schema_files:
            spark.sparkContext.addFile(file)
        return schema_name
    paths.make_folder(spark, folder)
    for file in schema_files:
        shutil.copy(file, folder.removeprefix("file:"))
    return f"{folder}/{schema_name}"


def _with_namespaces(section: Column) -> Column:
    """Set the document root's namespace declarations on a section."""
    declarations = start_tag("", layout.NAMESPACE_ATTRIBUTES)[1:-1]
    return F.regexp_replace(
        section, r'^(\s*<[\w:]+)(?:\s+xmlns:\w+="[^"]*")*', f"$1{declarations}"
    )


def _is_invalid(xml: Column, xsd_path: str) -> Column:
    without_bom = F.ltrim(xml, F.lit("\N{BYTE ORDER MARK}"))
    parsed = F.from_xml(
        without_bom, "_corrupt_record string", {"rowValidationXSDPath": xsd_path}
    )
    return parsed["_corrupt_record"].isNotNull()

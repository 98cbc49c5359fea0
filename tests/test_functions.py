"""Example-based tests for the column functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import amounts, dates, text, xml
from tallyhouse.operators import normalize
from tests.support import make_dataframe, settings, parse_xml_tree

MARCH_4 = date(2024, 3, 4)


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", column_fn("value")).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_handles_locale_formats(spark, ansi):
    valid = {
        "100": "100",
        "1 234,56": "1234.56",
        "1,234.56": "1234.56",
        "1.234,56": "1234.56",
        "1.234.567,8": "1234567.8",
        "1,234": "1.234",
        "- 12,5": "-12.5",
        "+.5": "0.5",
        "7.": "7",
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        "0" * 60 + "1": "1",
        "999999999999999.9999": "999999999999999.9999",
    }
    invalid = [
        "",
        " ",
        ".",
        "-",
        "1,234,567",
        "1.2.3",
        "1.2,3.4",
        "1e3",
        "1-",
        "--1",
        "10\n",
    ]
    invalid += ["\N{ARABIC-INDIC DIGIT ONE}", "999999999999999.99995", "9" * 60, None]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, amounts.parse_amount, cases | dict.fromkeys(invalid))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_year_first_and_day_first(spark, ansi):
    valid = [
        "20240304",
        "2024-03-04",
        "2024/03/4",
        "04.03.2024",
        "4-3/2024 ",
        "2024-03-04 9:00",
    ]
    invalid = [
        "",
        "31.02.2024",
        "04.03.24",
        "2024.3.4",
        "14032024",
        "31.12.1752",
        "4000.01.01",
    ]
    invalid += [" 4.3.2024", "20240304\n", "2024", None]
    cases = {"03/04/2024": date(2024, 4, 3), "1.1.1753": date(1753, 1, 1)}
    cases |= dict.fromkeys(valid, MARCH_4) | dict.fromkeys(invalid)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, dates.parse_date, cases)


def test_format_amount_rounds_half_away_from_zero(spark):
    formatted = {
        "1000": "1000.00",
        "2.675": "2.68",
        "-2.675": "-2.68",
        "-0.004": "0.00",
    }
    cases = {Decimal(amount): expected for amount, expected in formatted.items()} | {
        None: ""
    }
    assert_maps(spark, amounts.format_amount, cases, "decimal(19,4)")


def test_format_date_uses_iso_format(spark):
    assert_maps(spark, dates.format_date, {MARCH_4: "2024-03-04", None: None}, "date")


def test_two_character_tax_id_prefix_is_stripped_if_it_starts_with_latin_letter(spark):
    cases = {
        "PL0000000001": "0000000001",
        "A123 ": "23",
        "Čz9": "9",
        "Жy9": "Жy9",
        "012": "012",
    }
    cases |= {"PL": "PL", "PL  ": "PL  ", " PL1": " PL1", "": "", None: None}
    assert_maps(spark, text.bare_tax_id, cases)


def test_report_text_is_sanitized_and_truncated(spark):
    cases = {
        "a<b>:c": "a?b??c",
        "a/b\\": "a!b?",
        "a\\nb": "a b",
        " a\nb & ż ": "a\nb & ż",
    }
    cases |= {"x" * 300: "x" * 255, "  ": "", None: ""}
    assert_maps(spark, text.report_text, cases)


def test_period_bounds_handle_leap_years_and_invalid_periods(spark):
    cases = {"202402": date(2024, 2, 29), "190002": date(1900, 2, 28)}
    cases |= {
        "202312": date(2023, 12, 31),
        "202313": None,
        "175212": None,
        "202403 ": None,
    }
    periods = spark.createDataFrame([(period,) for period in cases], "period string")
    bounds = normalize.add_period_bounds(periods).select("period", "date_to")
    assert dict(bounds.collect()) == cases


def test_addresses_are_formatted_as_single_line(spark):
    clients = make_dataframe(
        spark, "addresses", [{"city": " Town ", "street": " Road"}]
    )
    entities = make_dataframe(spark, "entities", [{"flat_no": "12"}, {"flat_no": " "}])
    assert normalize.add_client_address(clients).first().address == "Town,ul. Road"
    assert [
        row.address for row in normalize.add_entity_address(entities).collect()
    ] == [
        "00-001 City,Street 1 m: 12",
        "00-001 City,Street 1",
    ]


def test_text_round_trips_through_xml(spark):
    # Synthetic strings with characters that XML escapes, normalizes or forbids.
    unchanged = ("", " a ", "&amp; <b> ]]>", "one\r\ntwo\t", "\U0001f4b6")
    cases = {raw: raw for raw in unchanged}
    cases["nul\x00 bell\x07 \uffff"] = "nul? bell? ?"
    input_df = spark.createDataFrame([(raw,) for raw in cases], "value string")
    element = xml.record("outer", {"inner": "value", "absent": "nothing"})
    rows = (
        input_df.withColumn("nothing", F.lit(None)).select("value", element).collect()
    )
    assert {raw: parse_xml_tree(section) for raw, section in rows} == {
        raw: ("outer", [("inner", expected)]) for raw, expected in cases.items()
    }

"""Tests that parse written filings independently and compare them with a row-by-row reference."""

from __future__ import annotations

import calendar
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.filings import layout, queries, reader
from tallyhouse.filings.figures import Scope
from tallyhouse.filings.schema_check import validate_filings
from tallyhouse.filings.writer import FRAGMENT_ORDER, write_filings
from tallyhouse.operators.requests import get_requested_filings
from tallyhouse.plans import filing
from tallyhouse.schemas import TABLES
from tallyhouse.sources.tables import TableFolder
from tests.support import make_dataframe, rows_of, parse_xml_tree, make_pending_batch

NOW = datetime(2024, 10, 1, 6, 0, 0, 125_000)
ADDRESS_COLUMNS_BY_TAG = {
    "KodKraju": "country_code",
    "Wojewodztwo": "province",
    "Powiat": "county",
    "Gmina": "commune",
    "Ulica": "street",
    "NrDomu": "house_no",
    "NrLokalu": "flat_no",
    "Miejscowosc": "city",
    "KodPocztowy": "postcode",
}


def build_section(tag, prefix="tns", **fields):
    invalid_xml_chars = "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
    children = [
        (f"{prefix}:{name}", re.sub(invalid_xml_chars, "?", str(value)))
        for name, value in fields.items()
        if value is not None
    ]
    return f"tns:{tag}", children or ""


def round_to_cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def total(lines):
    return sum(line["amount"] for line in lines)


class ExpectedFilingBuilder:
    """Builds the expected XML trees from the exported tables, one filing at a time."""

    def __init__(self, spark, folder):
        self.rows = {
            name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in TABLES
        }
        self.numbers = {row["code"]: row["account_no"] for row in self.rows["accounts"]}
        self.names = {
            row["client_id"]: row["client_name"] for row in self.rows["client_register"]
        }
        self.entities = {row["entity_id"]: row for row in self.rows["entities"]}
        # Normalized tax IDs and names are verified against SQL in other tests.
        self.identities = {
            row[0]: row for row in queries.xml_entity(spark, folder).collect()
        }
        statements = {
            row["statement_id"]: row for row in self.rows["posted_statements"]
        }
        lines = [
            line | statements[line["statement_id"]]
            for line in self.rows["posted_lines"]
            if line["statement_id"] in statements
        ]
        self.ledger = sorted(
            lines, key=lambda line: (line["statement_no"], line["line_id"])
        )

    def document(self, entity_id, period, scope):
        entity_lines = [line for line in self.ledger if line["entity_id"] == entity_id]
        month_lines = [line for line in entity_lines if line["period"] == period]
        reported_lines = [
            line
            for line in month_lines
            if line["client_id"] in self.names and line["receiver_code"] in self.numbers
        ]
        balances = self.rows["balances"]
        openings = [row["opening"] for row in balances if row["entity_id"] == entity_id]
        if scope is Scope.CUMULATIVE:
            sender_lines, net_outflow = self.rows["posted_lines"], total(entity_lines)
            line_numbers = [line["statement_no"] for line in reported_lines]
            control_totals = {
                "SumaObciazen": round_to_cents(net_outflow),
                "SumaUznan": 0,
            }
        else:
            sender_lines, net_outflow, line_numbers = (
                month_lines,
                total(month_lines),
                range(1, len(reported_lines) + 1),
            )
            prior_outflow = total(
                line for line in entity_lines if line["period"] < period
            )
            openings = sorted(
                opening - prior_outflow for opening in openings if opening is not None
            )[-1:]
            debits = total(line for line in month_lines if line["amount"] > 0)
            control_totals = {
                "SumaObciazen": round_to_cents(debits),
                "SumaUznan": round_to_cents(debits - net_outflow),
            }
        accounts = {self.numbers.get(line["sender_code"]) for line in sender_lines} - {
            None
        }
        return "tns:JPK", [
            self.heading(entity_id, period),
            self.entity(entity_id),
            build_section("NumerRachunku", NumerRachunku=max(accounts, default=None)),
            *sorted(
                (self.balance(opening, net_outflow) for opening in openings), key=str
            ),
            *map(self.line, reported_lines, line_numbers),
            build_section(
                "WyciagCtrl", LiczbaWierszy=len(reported_lines), **control_totals
            ),
        ]

    def heading(self, entity_id, period):
        year, month = period[:4], period[4:]
        return build_section(
            "Naglowek",
            KodFormularza=layout.FORM_CODE,
            WariantFormularza=3,
            CelZlozenia=1,
            DataWytworzeniaJPK="2024-10-01T06:00:00.125",
            DataOd=f"{year}-{month}-01",
            DataDo=f"{year}-{month}-{calendar.monthrange(int(year), int(month))[1]}",
            DomyslnyKodWaluty="PLN",
            KodUrzedu=self.entities[entity_id]["office_code"],
        )

    def entity(self, entity_id):
        _, tax_id, name, _ = self.identities[entity_id]
        address = {
            tag: self.entities[entity_id][column]
            for tag, column in ADDRESS_COLUMNS_BY_TAG.items()
        }
        return "tns:Podmiot1", [
            build_section("IdentyfikatorPodmiotu", "etd", NIP=tax_id, PelnaNazwa=name),
            build_section("AdresPodmiotu", "etd", **address),
        ]

    def balance(self, opening, net_outflow):
        closing = None if opening is None else opening - net_outflow
        return build_section("Salda", SaldoPoczatkowe=opening, SaldoKoncowe=closing)

    def line(self, line, line_number):
        return build_section(
            "WyciagWiersz",
            NumerWiersza=line_number,
            DataOperacji=line["operation_date"],
            NazwaPodmiotu=self.names[line["client_id"]],
            OpisOperacji=line["description"],
            KwotaOperacji=round_to_cents(line["amount"]),
            RachunekBankowyKlienta=self.numbers[line["receiver_code"]],
        )


@pytest.fixture(scope="module")
def by_hand(spark, awkward):
    return ExpectedFilingBuilder(spark, awkward)


@pytest.fixture(scope="module")
def march(spark, first_import, tmp_path_factory):
    """Return the XML of a valid filing with two statement lines."""
    months = make_dataframe(spark, "posted_statements", [{}])
    folder = str(tmp_path_factory.mktemp("march"))
    files = filing.file_months(spark, first_import.warehouse_path, months, NOW, folder)
    return Path(files.first().file_path).read_text(encoding="utf-8")


@pytest.mark.parametrize("lines_per_part", [7, 25_000])
@pytest.mark.parametrize("scope", Scope)
def test_written_filings_match_reference(
    spark, awkward, by_hand, tmp_path, scope, lines_per_part
):
    tables = TableFolder(spark, awkward)
    folder = tmp_path / "out put+%"
    targets = get_requested_filings(tables["report_requests"], tables["entities"])
    files = write_filings(targets, tables, NOW, str(folder), scope, lines_per_part)

    written = rows_of(files, "entity_id", "period", "file_path")
    assert [file[:2] for file in written] == rows_of(targets)
    for entity_id, period, path in written:
        assert parse_xml_tree(Path(path).read_bytes()) == by_hand.document(
            entity_id, period, scope
        )
    assert {str(path) for path in folder.rglob("*") if path.is_file()} == {
        f[2] for f in written
    }
    summary = reader.summarize_filings(spark, str(folder))
    assert rows_of(summary, "entity_id", "period", "file_path") == written


def test_sorted_fragments_concatenate_to_full_documents(spark, awkward, by_hand):
    documents = {}
    fragments = queries.assemble_filings(spark, awkward).orderBy(*FRAGMENT_ORDER, "xml")
    for row in fragments.collect():
        documents.setdefault((row.entity_id, row.period), []).append(row.xml)
    assert documents
    for filing_key, xml_parts in documents.items():
        assert parse_xml_tree("".join(xml_parts).encode()) == by_hand.document(
            *filing_key, Scope.CUMULATIVE
        )


def test_section_queries_match_document_sections(spark, awkward, by_hand):
    def get_expected_sections(row):
        period = row.asDict().get("period", "202403")
        return by_hand.document(row.entity_id, period, Scope.CUMULATIVE)[1]

    section_indexes = {
        queries.xml_header: 0,
        queries.xml_entity: 1,
        queries.xml_control: -1,
    }
    for query, index in section_indexes.items():
        for row in query(spark, awkward).collect():
            assert parse_xml_tree(row.xml) == get_expected_sections(row)[index]
    for row in queries.xml_account_balances(spark, awkward).collect():
        assert parse_xml_tree(row.account_xml) == get_expected_sections(row)[2]
        assert row.balance_xml is None or parse_xml_tree(
            row.balance_xml
        ) in get_expected_sections(row)
    lines = {line["line_id"]: line for line in by_hand.ledger}
    for row in queries.xml_lines(spark, awkward).collect():
        assert parse_xml_tree(row.xml) == by_hand.line(
            lines[row.line_id], lines[row.line_id]["statement_no"]
        )


def test_document_declares_encoding_schema_and_form_code(march):
    assert march.startswith('<?xml version="1.0" encoding="UTF-8"?>')
    assert (
        'xsi:schemaLocation="http://jpk.mf.gov.pl/wzor/2019/09/27/09271/ schema.xsd"'
        in march
    )
    assert (
        f'<tns:KodFormularza wersjaSchemy="1-0" kodSystemowy="{layout.FORM_CODE} (3)">'
        in march
    )


def test_rerun_overwrites_only_target_file(site, march):
    folder = Path(site.output_path, "202403")
    folder.mkdir(parents=True)
    for name in ("202403_E1.xml", "202403_e2.xml"):
        (folder / name).write_text("earlier")
    months = make_dataframe(
        site.spark, "posted_statements", [{"entity_id": "e1 "}, {"entity_id": "gone"}]
    )
    filing.file_months(site.spark, site.warehouse_path, months, NOW, site.output_path)
    assert {file.name: file.read_text() for file in folder.iterdir()} == {
        "202403_E1.xml": march,
        "202403_e2.xml": "earlier",
    }


def test_reloading_filed_month_creates_numbered_corrections(site):
    def run_month_end(*batches):
        site.deliver(*batches)
        paths = (site.inbox_path, site.warehouse_path, site.output_path)
        return rows_of(
            filing.run_month_end(site.spark, *paths, NOW), "correction_no", "batch_id"
        )

    def run_corrections():
        files = filing.file_corrections(
            site.spark, site.warehouse_path, NOW, site.output_path
        )
        return rows_of(files, "correction_no", "batch_id")

    assert run_month_end(make_pending_batch(12, [1])) == [(0, 12)]
    assert run_month_end(make_pending_batch(13, [2])) == [(1, 13)]
    assert run_corrections() == []
    site.deliver(make_pending_batch(14, [3]))
    site.run_import()
    assert run_corrections() == [(2, 14)]

    filed_lines = reader.read_filed_lines(site.spark, site.output_path)
    assert rows_of(filed_lines, "correction_no", "amount") == [(0, 1), (1, 2), (2, 3)]
    purpose_codes = {
        file.name: dict(parse_xml_tree(file.read_bytes())[1][0][1])["tns:CelZlozenia"]
        for file in Path(site.output_path).rglob("*.xml")
    }
    assert purpose_codes == {
        "202403_E1.xml": "1",
        "202403-1_E1.xml": "2",
        "202403-2_E1.xml": "2",
    }


def test_reader_handles_indentation_and_bom(spark, march, tmp_path):
    indented = "\N{BYTE ORDER MARK}" + march.replace("><", ">\r\n    <")
    (tmp_path / "202403_E1.xml").write_bytes(indented.encode())
    lines = reader.read_filed_lines(spark, str(tmp_path))
    assert rows_of(lines, "line_position", "description", "amount") == [
        (1, "goods", 100),
        (2, "goods", -30),
    ]
    assert rows_of(validate_filings(spark, str(tmp_path)), "is_valid") == [(True,)]


@pytest.mark.parametrize("lost", ["<tns:WyciagWiersz>", "<tns:WyciagCtrl>"])
def test_reader_raises_on_line_count_mismatch(spark, march, tmp_path, lost):
    # Simulate corruption by removing one element.
    (tmp_path / "202403_E1.xml").write_text(re.sub(f"{lost}.*\n", "", march, count=1))
    with pytest.raises(reader.CorruptFilingError, match="202403_E1.xml"):
        reader.read_filed_lines(spark, str(tmp_path))


def test_schema_validation_reports_error_location(spark, march, tmp_path):
    # Each file is named after the corruption injected into it.
    files = {
        "intact": march,
        "empty": re.sub("<tns:WyciagWiersz>.*\n", "", march),
        "amount": march.replace(">-30.00<", ">-30,00<"),
        "between": march.replace(
            "</tns:WyciagWiersz>", "</tns:WyciagWiersz><tns:Extra/>", 1
        ),
        "identity": march.replace(">0000000001<", ">1<").replace(">0001<", "><"),
        "uncontrolled": re.sub("<tns:WyciagCtrl>.*\n", "", march),
        "cut": march[:-8],
    }
    for name, text in files.items():
        (tmp_path / f"202403_{name}.xml").write_text(text)
    results = validate_filings(spark, str(tmp_path))
    assert rows_of(
        results, "entity_id", "is_valid", "problems", "first_invalid_line"
    ) == [
        ("amount", False, "lines", 2),
        ("between", False, "lines", 2),
        ("cut", False, "structure", None),
        ("empty", True, None, None),
        ("identity", False, "heading,entity", None),
        ("intact", True, None, None),
        ("uncontrolled", False, "structure", None),
    ]


def test_schema_valid_anomalies_only_produce_warnings(spark, march, tmp_path):
    balance_xml = re.search("<tns:Salda>.*\n", march)[0]
    # Each file is modified to trigger the warning it is named after.
    files = {
        "blank_entity_text": march.replace(">City<", "><"),
        "blank_line_text": march.replace(">goods<", "> <", 1),
        "empty_balance": march.replace(balance_xml, "<tns:Salda></tns:Salda>"),
        "long_line_text": march.replace(">goods<", f">{'&amp;' * 256}<", 1),
        "no_account": re.sub(r"<tns:NumerRachunku>\d+</tns:NumerRachunku>", "", march),
        "no_balance": march.replace(balance_xml, ""),
        "several_balances": march.replace(balance_xml, balance_xml * 2),
    }
    for name, text in {**files, "sound": march.replace("goods", "&amp;" * 255)}.items():
        (tmp_path / f"202403_{name}.xml").write_text(text)
    results = rows_of(
        validate_filings(spark, str(tmp_path)), "entity_id", "is_valid", "warnings"
    )
    assert results == [*((name, True, name) for name in files), ("sound", True, None)]


def test_validation_supports_schema_with_inline_line_element(spark, march, tmp_path):
    main_path, imported_path = layout.BUNDLED_SCHEMA
    bundled_xsd = Path(main_path).read_text(encoding="utf-8")
    line_element = re.search(
        r'(?ms)^  <xs:element name="WyciagWiersz">.*?^  </xs:element>', bundled_xsd
    )[0]
    inline_element = line_element.replace(
        '"WyciagWiersz"', '"WyciagWiersz" maxOccurs="unbounded"'
    )
    nested_xsd = re.sub(
        '<xs:element ref="tns:WyciagWiersz".*',
        inline_element,
        bundled_xsd.replace(line_element, ""),
    )
    (tmp_path / "nested.xsd").write_text(nested_xsd)
    # Files "b" and "c" are deliberately corrupted.
    files = {
        "a": march,
        "b": march.replace("-30.00", "x"),
        "c": march.replace(">0001<", "><"),
    }
    for name, text in files.items():
        (tmp_path / f"202403_{name}.xml").write_text(text)
    results = validate_filings(
        spark, str(tmp_path), [str(tmp_path / "nested.xsd"), imported_path]
    )
    assert rows_of(results, "entity_id", "problems", "first_invalid_line") == [
        ("a", None, None),
        ("b", "lines", 2),
        ("c", "structure", None),
    ]

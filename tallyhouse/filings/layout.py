"""Constants and file naming conventions for the filing format."""

from __future__ import annotations

from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.schemas import MONTH_KEY

# XML namespaces by prefix, and the schema location declared in each filing.
NAMESPACES = {
    "tns": "http://jpk.mf.gov.pl/wzor/2019/09/27/09271/",
    "etd": "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2018/08/24/eD/DefinicjeTypy/",
    "xsi": "http://www.w3.org/2001/XMLSchema-instance",
}
NAMESPACE_ATTRIBUTES = {f"xmlns:{prefix}": uri for prefix, uri in NAMESPACES.items()}
ROOT_ATTRIBUTES = {
    **NAMESPACE_ATTRIBUTES,
    "xsi:schemaLocation": f"{NAMESPACES['tns']} schema.xsd",
}
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# The root element and its children, in document order.
ROOT = "tns:JPK"
HEADING = "tns:Naglowek"
ENTITY = "tns:Podmiot1"
ACCOUNT = "tns:NumerRachunku"
BALANCES = "tns:Salda"
LINE = "tns:WyciagWiersz"
CONTROL = "tns:WyciagCtrl"

# The main XSD, followed by the file it imports.
BUNDLED_SCHEMA = tuple(
    str(Path(__file__).parent / "xsd" / name)
    for name in ("filing.xsd", "common_types.xsd")
)
_SCHEMA_FIXED_VALUES = {
    declaration.get("name"): declaration.get("fixed")
    for declaration in ElementTree.parse(BUNDLED_SCHEMA[0]).iterfind(".//*[@fixed]")
}

# Form metadata written to the header.
FORM_CODE = _SCHEMA_FIXED_VALUES["KodFormularza"]
FORM_ATTRIBUTES = {
    name: _SCHEMA_FIXED_VALUES[name] for name in ("wersjaSchemy", "kodSystemowy")
}
FORM_VARIANT = _SCHEMA_FIXED_VALUES["WariantFormularza"]
PURPOSE_FIRST_FILING = "1"
PURPOSE_CORRECTION = "2"
DEFAULT_CURRENCY = "PLN"

# Leaf elements mapped to their source columns, in document order.
IDENTITY_LEAVES = {"etd:NIP": "bare_tax_id", "etd:PelnaNazwa": "full_name"}
ADDRESS_LEAVES = {
    "etd:KodKraju": "country_code",
    "etd:Wojewodztwo": "province",
    "etd:Powiat": "county",
    "etd:Gmina": "commune",
    "etd:Ulica": "street",
    "etd:NrDomu": "house_no",
    "etd:NrLokalu": "flat_no",
    "etd:Miejscowosc": "city",
    "etd:KodPocztowy": "postcode",
}
ACCOUNT_LEAVES = {"tns:NumerRachunku": "account_no"}
BALANCE_LEAVES = {"tns:SaldoPoczatkowe": "opening", "tns:SaldoKoncowe": "closing"}
LINE_AMOUNT = "tns:KwotaOperacji"
LINE_LEAVES = {
    "tns:NumerWiersza": "row_label",
    "tns:DataOperacji": "operation_date",
    "tns:NazwaPodmiotu": "client_name",
    "tns:OpisOperacji": "description",
    LINE_AMOUNT: "amount_text",
    "tns:RachunekBankowyKlienta": "account_no",
}
CONTROL_LEAVES = {
    "tns:LiczbaWierszy": "row_count",
    "tns:SumaObciazen": "debit_total",
    "tns:SumaUznan": "credit_total",
}

# Unique key of a filing. A month's original filing has correction number 0.
FILING_KEY = [*MONTH_KEY, "correction_no"]

FILE_PATTERN = "[0-9]" * 6 + "{,-[0-9]*}_*.xml"
_FILE_NAME_REGEX = r"^(\d{6})(?:-(\d+))?_(.*)\.xml\z"


def file_name(
    correction_no: ColumnOrName = "correction_no", suffix: str = ".xml"
) -> Column:
    """Build the relative path `<period>/<period>_<entity>.xml`.

    Corrections add `-<correction_no>` after the period in the file name. Path-unsafe characters
    in the entity ID are escaped as `~` followed by their hex code.
    """
    encoded = F.replace(F.url_encode("entity_id"), F.lit("*"), F.lit("%2A"))
    entity = F.replace(encoded, F.lit("%"), F.lit("~"))
    prefix = F.concat_ws("-", "period", F.nullifzero(correction_no))
    return F.concat("period", F.lit("/"), prefix, F.lit("_"), entity, F.lit(suffix))


def parse_filing_key(path_col: str) -> list[Column]:
    """Parse the `FILING_KEY` columns from a file path column."""
    name = F.substring_index(path_col, "/", -1)
    entity = F.replace(
        F.regexp_extract(name, _FILE_NAME_REGEX, 3), F.lit("~"), F.lit("%")
    )
    correction_no = F.regexp_extract(name, _FILE_NAME_REGEX, 2).try_cast("int")
    return [
        F.url_decode(entity).alias("entity_id"),
        F.substring(name, 1, 6).alias("period"),
        F.zeroifnull(correction_no).alias("correction_no"),
    ]

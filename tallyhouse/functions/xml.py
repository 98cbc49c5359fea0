"""Builds XML with string expressions, which support whole-stage codegen, unlike `to_xml`."""

from __future__ import annotations

from collections.abc import Mapping
from xml.sax import saxutils

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are illegal in XML 1.0, even when escaped.
_FORBIDDEN_CHARS = [
    chr(code) for code in (*range(0x20), 0xFFFE, 0xFFFF) if chr(code) not in "\t\n\r"
]
# Line breaks are escaped because a parser would otherwise normalize them.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x1F&<>\x{FFFE}\x{FFFF}]"


def escape(col_name: str) -> Column:
    """Escape a column so it round-trips through an XML parser. Forbidden characters become `?`."""
    text = f"CAST({col_name} AS string)"
    forbidden_hex = "".join(_FORBIDDEN_CHARS).encode().hex()
    escaped = f"translate({text}, string(X'{forbidden_hex}'), repeat('?', {len(_FORBIDDEN_CHARS)}))"
    for character, entity in _ESCAPES.items():
        escaped = f"replace({escaped}, chr({ord(character)}), '{entity}')"
    return F.expr(f"if({text} RLIKE r'{_NEEDS_ESCAPE_PATTERN}', {escaped}, {text})")


def start_tag(tag: str, attributes: Mapping[str, str] | None = None) -> str:
    formatted_attrs = (
        f" {name}={saxutils.quoteattr(value)}"
        for name, value in (attributes or {}).items()
    )
    return f"<{tag}{''.join(formatted_attrs)}>"


def end_tag(tag: str) -> str:
    return f"</{tag}>"


def element(tag: str, *children: Column) -> Column:
    """Wrap already serialized XML children in an element, skipping null children."""
    return F.concat_ws("", F.lit(start_tag(tag)), *children, F.lit(end_tag(tag)))


def leaf(tag: str, col_name: str) -> Column:
    """Build a text element from a column. Null stays null; an empty string gives an empty element."""
    return F.concat(F.lit(start_tag(tag)), escape(col_name), F.lit(end_tag(tag)))


def fixed_leaf(
    tag: str, text: str, attributes: Mapping[str, str] | None = None
) -> Column:
    """Build a constant text element as a literal column."""
    return F.lit(start_tag(tag, attributes) + saxutils.escape(text) + end_tag(tag))


def record(tag: str, leaves: Mapping[str, str]) -> Column:
    """Build an element with leaf children from an ordered mapping of tag to column name."""
    return element(
        tag, *(leaf(leaf_tag, col_name) for leaf_tag, col_name in leaves.items())
    )

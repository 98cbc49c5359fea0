"""Load the DuckDB reference SQL that computes expected query results independently of Spark.

SQL files are stored in each package's `sql` folder and named after what they compute. Within a
file, `${package.name}` inlines another file as a subquery, and the macros below can be applied
to a column.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# `@` is the placeholder for the column argument.
_SQL_MACROS = {
    "fold": "upper(rtrim(@, ' '))",
    "is_period": "(regexp_full_match(@, '[0-9]{4}(0[1-9]|1[0-2])') AND @ >= '1753')",
    "debit_sum": "coalesce(sum(@) FILTER (@ > 0), 0)::DECIMAL(29, 4)",
    "credit_sum": "coalesce(-sum(@) FILTER (@ < 0), 0)::DECIMAL(29, 4)",
    "bare_tax_id": (
        "CASE WHEN length(rtrim(@, ' ')) < 3 THEN @"
        r" WHEN regexp_matches(@, '^\p{Latin}') THEN rtrim(substr(@, 3), ' ')"
        " ELSE rtrim(@, ' ') END"
    ),
    "report_text": (
        r"rtrim(left(translate(replace(trim(left(@, 256), ' '), '\n', ' '), '<>:\/', '????!'),"
        " 255), ' ')"
    ),
    "xml_text": r"regexp_replace(@, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '?', 'g')",
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+\.\w+)\}")


def sql_name(query: Callable) -> str:
    """Return the `package.name` of a query function's reference SQL, which may not exist."""
    return f"{query.__module__.split('.')[1]}.{query.__name__}"


def has_expected_sql(name: str) -> bool:
    return _get_sql_resource(name).is_file()


def covers_all_columns(name: str) -> bool:
    """Return whether reference SQL exists and covers every output column.

    SQL that omits a column, such as a file path, declares this in its first line.
    """
    return has_expected_sql(name) and not load_expected_sql(name).startswith(
        "-- Leaves out"
    )


def load_expected_sql(name: str) -> str:
    """Load and expand the reference SQL for `name`, such as `operators.closing_balances`."""
    return expand_sql(_get_sql_resource(name).read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Expand the macros and subquery references in `sql`."""
    sql = _MACRO_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), sql
    )
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )


def _get_sql_resource(name: str) -> Traversable:
    package, query = name.split(".")
    return files(f"tallyhouse.{package}") / "sql" / f"{query}.sql"

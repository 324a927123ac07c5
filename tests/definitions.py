"""Reference SQL definitions for validating the Spark jobs against DuckDB on small datasets.

Each package has one ``sql/<name>.sql`` per table or query, written for clarity rather than scale. A definition may
select from other definitions by name and from ``bronze_<export>``, and may call the macros below as
``{macro: argument; argument}``.
"""

import re
from collections.abc import Iterable
from pathlib import Path

import hirelake
from hirelake.schemas import EXPORTS
from hirelake.vocabulary import STAGES


def _build_parse_sql(pattern: str, conversion_sql: str) -> str:
    return f"CASE WHEN regexp_full_match(trim($1, ' '), '{pattern}') THEN {conversion_sql} END"


def _build_date_parse_sql(pattern: str, date_format: str) -> str:
    return _build_parse_sql(
        pattern,
        f"if(contains($1, '0000'), NULL, try_strptime(trim($1, ' '), '{date_format}')::DATE)",
    )


_SLASHES = r"\d\d?/\d\d?/\d\d\d\d"
_NUMBER = r"[+-]?\d+(\.\d+)?"
_ISO_DATE_SQL = _build_date_parse_sql(r"\d\d\d\d-\d\d-\d\d", "%Y-%m-%d")
_DAY_FIRST = _build_date_parse_sql(_SLASHES, "%d/%m/%Y")
_MONTH_FIRST = _build_date_parse_sql(_SLASHES, "%m/%d/%Y")
_ROUND_HALF_UP_SQL = "(2 * abs($1)::HUGEINT * $3 + abs($2)) // nullif(2 * abs($2), 0)"
_HALF_EVEN_CORRECTION_SQL = (
    "(2 * abs($1)::HUGEINT * $3 % nullif(4 * abs($2), 0) = abs($2))::INT"
)

_SQL_MACROS = {
    "trim": "trim($1, ' ')",
    "fold": "lower(trim($1, ' '))",
    "yes": "coalesce(lower(trim($1, ' ')) = 'true', false)",
    "iso": _ISO_DATE_SQL,
    "day_first": _DAY_FIRST,
    "month_first": _MONTH_FIRST,
    "mixed": f"coalesce({_ISO_DATE_SQL}, {_DAY_FIRST}, {_MONTH_FIRST})",
    "whole": _build_parse_sql(r"[+-]?\d+", "try_cast($1 AS INT)"),
    "money": _build_parse_sql(_NUMBER, "try_cast($1 AS DECIMAL(12, 2))"),
    "count": _build_parse_sql(_NUMBER, "trunc(try_cast($1 AS DECIMAL(10, 1)))::INT"),
    "order": f"(list_position({list(STAGES)}, $1) - 1)",
    "date_key": "CASE WHEN year($1) BETWEEN 2023 AND 2026 THEN strftime($1, '%Y%m%d')::INT END",
    # Round the ratio of integers $1 / $2 to a multiple of 1 / $3 using exact arithmetic.
    "half_up": f"(sign($1) * sign($2) * ({_ROUND_HALF_UP_SQL}) / $3)",
    "half_even": f"(sign($1) * sign($2) * ({_ROUND_HALF_UP_SQL} - {_HALF_EVEN_CORRECTION_SQL}) / $3)",
}


def _expand_macro(snippet: re.Match) -> str:
    arguments = snippet[2].split("; ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: f"({arguments[int(placeholder[1]) - 1]})",
        _SQL_MACROS[snippet[1]],
    )


def _load_definitions(root_dirs: Iterable[Path]) -> dict[str, str]:
    definitions = {}
    for table, columns in EXPORTS.items():
        select_list = ", ".join(
            f"if({name} IN ('', 'nan', 'None'), NULL, {name}) AS {name}"
            for name in columns
        )
        definitions[f"bronze_{table}"] = f"SELECT {select_list} FROM {table}"
    for root_dir in root_dirs:
        for path in root_dir.glob("*/sql/*.sql"):
            definitions[path.stem] = re.sub(
                r"\{(\w+): ([^{}]+)\}", _expand_macro, path.read_text(encoding="utf-8")
            )
    return definitions


def _resolve_dependencies(name: str, definitions: dict[str, str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    sources = re.findall(r"(?:FROM|JOIN)\s+(\w+)", definitions[name])
    dependencies = [
        _resolve_dependencies(source, definitions)
        for source in sources
        if source in definitions
    ]
    return list(
        dict.fromkeys([*(table for tables in dependencies for table in tables), name])
    )


def build_sql_statements(
    names: Iterable[str], extra_dir: Path | None = None
) -> dict[str, str]:
    """Build a self-contained SQL statement over the exports and lookups for each name that has a definition."""
    definitions = _load_definitions(
        [Path(hirelake.__file__).parent, *([extra_dir] if extra_dir else [])]
    )

    def build_statement(name: str) -> str:
        ctes = (
            f"{table} AS MATERIALIZED (\n{definitions[table]})"
            for table in _resolve_dependencies(name, definitions)
        )
        return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in names if name in definitions}

"""Reference SQL statements for verifying query results in DuckDB.

Each package stores them as ``sql/<query>.sql``. They reference snapshot tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INLINE_QUERY_PATTERN = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)

# With one of these directives, a table reference resolves to the statement named <prefix><table>, if it exists.
_TABLE_PREFIX_BY_DIRECTIVE = {
    "-- Bronze comes from the extract files.": "extracted_",
    "-- Only the early updates were sent.": "early_",
    "-- Silver combines two business units.": "combined_",
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a query has a reference SQL statement. Approximate queries and ML models have none."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return a query's reference SQL, including the statements it depends on."""
    return build_standalone_sql(_load_statements()[name])


def _expand_inline_queries(sql: str) -> str:
    """Expand each ``{{ ... }}`` into a standalone subquery that resolves table names independently."""
    return _INLINE_QUERY_PATTERN.sub(
        lambda match: f"({build_standalone_sql(match[1])})", sql
    )


def build_standalone_sql(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    prefix = next(
        (
            prefix
            for directive, prefix in _TABLE_PREFIX_BY_DIRECTIVE.items()
            if directive in sql
        ),
        "",
    )

    def collect_dependencies(statement: str) -> None:
        for table in _TABLE_REFERENCE_PATTERN.findall(
            _INLINE_QUERY_PATTERN.sub("", statement)
        ):
            name = prefix + table if has_statement(prefix + table) else table
            if has_statement(name) and table not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[table] = _expand_inline_queries(_load_statements()[name])

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"

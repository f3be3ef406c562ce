"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles and not tuned for scale.

A SQL file can reference another file's result as a table of the same name, and can call the macros in ``macros.sql``.
"""

import re
from functools import cache
from importlib.resources import files

_MACRO_PATTERN = re.compile(r"CREATE MACRO (\w+)\((.*?)\) AS\s+(.*?);\n", re.DOTALL)
_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def build_statement(name: str) -> str:
    """Build the named query as a single SQL statement that depends only on the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_sources()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def exists(name: str) -> bool:
    return name in _load_sql_sources()


def is_self_contained(name: str) -> bool:
    """Return whether the query exists and can run without registering the ``decode_entities`` UDF in DuckDB."""
    return exists(name) and "decode_entities(" not in build_statement(name)


@cache
def _load_sql_sources() -> dict[str, str]:
    entries = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def _resolve_dependencies(name: str) -> list[str]:
    upstream_tables = dict.fromkeys(
        table
        for table in _TABLE_PATTERN.findall(_load_sql_sources()[name])
        if table in _load_sql_sources()
    )
    return [
        dependency
        for table in upstream_tables
        for dependency in _resolve_dependencies(table)
    ] + [name]


def _expand_macros(sql: str) -> str:
    # Assumes each macro only calls macros defined above it, and that arguments are plain identifiers or numbers.
    for name, parameters, body in reversed(
        _MACRO_PATTERN.findall(_load_sql_sources()["macros"])
    ):
        template = body.replace("\\", r"\\")
        parameter_names = re.findall(r"\w+", parameters)
        for parameter in parameter_names:
            template = re.sub(rf"\b{parameter}\b", rf"\\g<{parameter}>", template)
        args_pattern = ", ".join(
            rf"(?P<{parameter}>[\w.]+)" for parameter in parameter_names
        )
        sql = re.sub(rf"\b{name}\({args_pattern}\)", f"({template})", sql)
    return sql

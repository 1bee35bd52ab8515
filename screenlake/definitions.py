"""Reference definitions of the queries in plain DuckDB SQL.

A package's ``sql`` folder has one file for each query that can be expressed in SQL. The
statements favour clarity over speed, and the tests check the Spark results against them. They
read raw tables by name and typed tables as ``typed_<name>``, which ``with_typed_tables`` defines.
"""

import re
from importlib import resources

from screenlake.sources.schemas import FEED_TABLES, DUMP_TABLES, Table

_CAST_TEMPLATES = {
    "string": r"nullif(nullif({0}, ''), '\N')",
    "int": "try_cast(regexp_extract({0}, '^ *[+-]?[0-9]+ *$') AS INT)",
    "double": r"try_cast(regexp_extract({0}, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DOUBLE)",
}


def list_defined_queries(package: str) -> list[str]:
    """List the queries in a package, such as ``analyses``, that have a SQL definition."""
    folder = resources.files(f"screenlake.{package}") / "sql"
    return sorted(file.name.removesuffix(".sql") for file in folder.iterdir())


def load_query_definition(package: str, name: str) -> str:
    """Load a query's reference SQL as a single statement over the raw tables."""
    file = resources.files(f"screenlake.{package}") / "sql" / f"{name}.sql"
    return with_typed_tables(file.read_text(encoding="utf-8"))


def with_typed_tables(statement: str) -> str:
    """Prefix a statement with a CTE for each typed table it references."""
    used_tables = [
        table
        for table in DUMP_TABLES + FEED_TABLES
        if re.search(rf"typed_{table.name}\b", statement)
    ]
    if not used_tables:
        return statement
    return f"WITH {', '.join(map(_typed_table_cte, used_tables))}\nSELECT * FROM (\n{statement}\n)"


def _typed_table_cte(table: Table) -> str:
    columns = ", ".join(
        _CAST_TEMPLATES.get(data_type, "{0}").format(f'"{name}"') + f' AS "{name}"'
        for name, data_type in table.columns.items()
    )
    return f"typed_{table.name} AS (SELECT {columns} FROM {table.name})"

"""Ad hoc SQL queries over catalogue tables registered as temporary views."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import DUMP_TABLES, Table

DATED_ROLES_VIEW = """
    SELECT credit.nconst, credit.tconst, credit.characters, title.startYear
    FROM title_principals AS credit JOIN title_basics AS title USING (tconst)
    WHERE credit.category IN ('actor', 'actress') AND credit.characters IS NOT NULL
"""

ROLES_BY_BIRTH_PERIOD = """
    SELECT nconst, primaryName, count(*) AS roles, min(startYear) AS first_year
    FROM name_basics JOIN dated_roles USING (nconst)
    WHERE birthYear BETWEEN :first AND :last
    GROUP BY nconst, primaryName
"""


def run_sql(
    spark: SparkSession,
    catalog: Catalog,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    views: Mapping[str, str] | None = None,
    tables: Iterable[Table] = DUMP_TABLES,
) -> DataFrame:
    """Run a SQL statement against the typed ``tables`` and the derived ``views``.

    ``views`` maps view names to SQL, and each view may reference earlier ones. Existing views
    with the same names are replaced. ``parameters`` are bound to named markers such as ``:first``
    and never interpolated into the SQL, so they may come from an untrusted source.
    """
    catalog.register_views(tables)
    for name, definition in (views or {}).items():
        spark.sql(definition).createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))

"""Catalog table schemas and type casting for raw rows."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.values import parse_as, quoted

# Credit categories for cast members.
ACTING_CATEGORIES = ("actor", "actress")

# Column metadata indicating that missing values have already been normalized to null.
_TYPED_METADATA = {"screenlake": "typed"}


class CatalogError(ValueError):
    """Raised when a required table, file or column is missing or unusable."""


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their Spark types. The first column is the key."""

    name: str
    columns: dict[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw input, with years, counts and ratings as strings."""
        return ", ".join(
            f"{name} {'string' if data_type in ('int', 'double') else data_type}"
            for name, data_type in self.columns.items()
        )

    def typed(self, rows: DataFrame, verbatim: Collection[str] = ()) -> DataFrame:
        """Cast string columns to their declared types, with null for missing or malformed values.

        Undeclared columns remain strings. Columns that are already typed or listed in
        ``verbatim`` pass through unchanged.
        """
        raw_string_columns = {
            field.name
            for field in rows.schema
            if field.dataType.simpleString() == "string"
            and field.metadata != _TYPED_METADATA
        }
        return rows.select(
            *(
                (
                    parse_as(name, self.columns.get(name, "string")).alias(name)
                    if name in raw_string_columns and name not in verbatim
                    else F.col(quoted(name))
                )
                for name in rows.columns
            )
        )

    def typed_for_storage(self, rows: DataFrame) -> DataFrame:
        """Apply ``typed`` and tag the columns with metadata so that readers skip re-parsing.

        This lets filters on string columns, including SQL filters, push down to the Parquet scan.
        """
        tagged_columns = [
            F.col(quoted(name)).alias(name, metadata=_TYPED_METADATA)
            for name in rows.columns
        ]
        return self.typed(rows).select(*tagged_columns)


def _define_table(name: str, **columns: str) -> Table:
    return Table(name, columns)


PEOPLE = _define_table(
    "name_basics",
    nconst="string",
    primaryName="string",
    birthYear="int",
    deathYear="int",
    primaryProfession="string",
    knownForTitles="string",
)
ALIASES = _define_table(
    "title_akas",
    titleId="string",
    ordering="int",
    title="string",
    region="string",
    language="string",
    types="string",
    attributes="string",
    isOriginalTitle="int",
)
TITLES = _define_table(
    "title_basics",
    tconst="string",
    titleType="string",
    primaryTitle="string",
    originalTitle="string",
    isAdult="int",
    startYear="int",
    endYear="int",
    runtimeMinutes="int",
    genres="string",
)
CREW = _define_table(
    "title_crew", tconst="string", directors="string", writers="string"
)
EPISODES = _define_table(
    "title_episode",
    tconst="string",
    parentTconst="string",
    seasonNumber="int",
    episodeNumber="int",
)
CREDITS = _define_table(
    "title_principals",
    tconst="string",
    ordering="int",
    nconst="string",
    category="string",
    job="string",
    characters="string",
)
RATINGS = _define_table(
    "title_ratings", tconst="string", averageRating="double", numVotes="int"
)

NEXT_TITLES = Table("title_basics_next", TITLES.columns)
RATING_UPDATES = _define_table(
    "rating_updates",
    updateId="bigint",
    tconst="string",
    averageRating="double",
    numVotes="int",
    observedAt="timestamp",
    receivedAt="timestamp",
)
TITLE_LINES = _define_table(
    "title_lines", lineId="bigint", fileName="string", line="string"
)
SEARCHES = _define_table("title_searches", searchId="bigint", searchText="string")

# The seven tables in a full dump, and the feed tables delivered afterwards.
DUMP_TABLES = (PEOPLE, ALIASES, TITLES, CREW, EPISODES, CREDITS, RATINGS)
FEED_TABLES = (NEXT_TITLES, RATING_UPDATES, TITLE_LINES, SEARCHES)


def get_table(name: str) -> Table:
    for table in DUMP_TABLES + FEED_TABLES:
        if table.name == name:
            return table
    raise CatalogError(f"there is no table named {name}")


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise a ``CatalogError`` listing any required columns missing from ``source``."""
    available_columns = set(actual_columns)
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise CatalogError(f"{source} lacks the column(s) {', '.join(missing_columns)}")

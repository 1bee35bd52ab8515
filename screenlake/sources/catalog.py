"""Uniform access to catalog tables across storage formats."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.sources import files, schemas
from screenlake.sources.schemas import CatalogError, Table
from screenlake.sources.tsv import read_tsv

Codes = str | Sequence[str]


def dump_path(folder: str, table: Table) -> str:
    """Return the path of a table's TSV file, or folder of files, within a dump."""
    return files.join(folder, table.name.replace("_", ".") + ".tsv.gz")


def parquet_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet data within a catalog folder."""
    return files.join(folder, f"{table.name}.parquet")


class Catalog:
    """A collection of tables, each loaded lazily on first access.

    Accessors return typed DataFrames. Keyword arguments filter a string column to the given
    values, as in ``catalog.credits(category=ACTING_CATEGORIES)``. Filters are applied before
    casting so that they can be pushed down to the file scan.
    """

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Tables in a folder, each as ``title_basics.parquet`` or as ``title.basics.tsv.gz``.

        Parquet tables may hold raw text or typed columns.
        """

        def read_table(table: Table) -> DataFrame:
            parquet_location = parquet_path(folder, table)
            tsv_location = dump_path(folder, table)
            if files.exists(spark, parquet_location):
                return spark.read.parquet(parquet_location)
            if files.exists(spark, tsv_location):
                return read_tsv(spark, tsv_location, [table.key])
            raise CatalogError(
                f"{table.name} is neither at {parquet_location} nor at {tsv_location}"
            )

        return cls(read_table)

    @classmethod
    def from_dump(
        cls,
        spark: SparkSession,
        folder: str,
        required_columns: Mapping[str, Sequence[str]] | None = None,
        quote: str = "",
    ) -> "Dump":
        """Create a catalog from a folder of TSV dump files.

        ``required_columns`` maps table names to the columns their files must contain. By default,
        all declared columns are required.
        """
        return Dump(spark, folder, required_columns or {}, quote)

    @classmethod
    def from_views(cls, spark: SparkSession) -> "Catalog":
        """Create a catalog from the session's views or metastore tables, resolved by name."""
        return cls(lambda table: spark.table(table.name))

    @classmethod
    def from_frames(cls, dataframes: Mapping[str, DataFrame]) -> "Catalog":
        """Create a catalog from raw or typed DataFrames keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    def raw(self, table: Table) -> DataFrame:
        """Return a table as stored, without casting."""
        if table.name not in self._opened:
            self._opened[table.name] = self._read(table)
        return self._opened[table.name]

    def typed(self, table: Table, **filters: Codes) -> DataFrame:
        df = self.raw(table)
        for column, values in filters.items():
            allowed_values = [values] if isinstance(values, str) else list(values)
            df = df.filter(F.col(column).isin(allowed_values))
        return table.typed(df)

    def register_views(self, tables: Iterable[Table] = schemas.DUMP_TABLES) -> None:
        """Register the typed tables as temporary views, replacing any with the same name."""
        for table in tables:
            self.typed(table).createOrReplaceTempView(table.name)

    def people(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.PEOPLE, **filters)

    def aliases(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.ALIASES, **filters)

    def titles(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.TITLES, **filters)

    def crew(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.CREW, **filters)

    def episodes(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.EPISODES, **filters)

    def credits(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.CREDITS, **filters)

    def ratings(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.RATINGS, **filters)

    def next_titles(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.NEXT_TITLES, **filters)

    def readings(self, **filters: Codes) -> DataFrame:
        return self.typed(schemas.RATING_UPDATES, **filters)

    def searches(self) -> DataFrame:
        return self.typed(schemas.SEARCHES)


class Dump(Catalog):
    """A catalog backed by TSV files, with cached file listings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        required_columns: Mapping[str, Sequence[str]],
        quote: str,
    ):
        def read_table(table: Table) -> DataFrame:
            columns = required_columns.get(table.name, list(table.columns))
            return read_tsv(
                spark, dump_path(folder, table), columns, quote, self.files_of(table)
            )

        super().__init__(read_table)
        self._folder = folder
        self._list = cache(partial(files.data_files, spark))

    def files_of(self, table: Table) -> list[files.FileInfo]:
        return self._list(dump_path(self._folder, table))

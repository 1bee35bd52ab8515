"""A versioned Parquet table with atomic commits."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenlake.sources import files
from screenlake.sources.schemas import CatalogError

# After this many consecutive upserts, the next one compacts the table into a full snapshot.
MAX_PENDING_UPSERTS = 16


class _Commit(NamedTuple):
    """A version's label and, for upsert deltas, the merge key and ordering columns."""

    label: str
    merged_by: Sequence[str]


class VersionedTable:
    """A single-writer table stored as a folder of numbered versions.

    A version becomes visible only when its commit marker exists. The marker is created after the
    data is written, so a job that fails midway leaves the previous version readable. Each marker
    includes a label that tells a restarted job what it has already applied. Old versions are
    retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._known: list[_Commit] = []
        self._last_written: dict[int, StructType] = {}

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [commit.label for commit in self._commits()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given 1-based ``version``, or the latest version by default."""
        commits = self._commits()
        if not commits:
            raise CatalogError(
                f"no version has been written to the table at {self.path} yet"
            )
        version = len(commits) if version is None else version
        if not 1 <= version <= len(commits):
            raise CatalogError(f"the table at {self.path} has no version {version}")
        snapshot_version = self._last_whole(version)
        schema = self._last_written.get(snapshot_version)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        snapshot_df = reader.parquet(self._folder(snapshot_version))
        if snapshot_version == version:
            return snapshot_df
        delta_paths = map(self._folder, range(snapshot_version + 1, version + 1))
        updates_df = self.spark.read.schema(snapshot_df.schema).parquet(*delta_paths)
        return _merged(snapshot_df, updates_df, *commits[version - 1].merged_by)

    def commit(
        self, rows: DataFrame, label: str, validate: Callable[[], None] | None = None
    ) -> None:
        """Replace the table's contents with ``rows``, which may be derived from ``read()``.

        ``validate`` runs after the write but before the commit. If it raises, the table is
        unchanged.
        """
        self._last_written = {
            self._write(rows, _Commit(label, ()), validate): rows.schema
        }

    def upsert(
        self, rows: DataFrame, key: str, order_by: Sequence[str], label: str
    ) -> None:
        """Upsert ``rows``, keeping the row with the highest ``order_by`` values for each ``key``.

        Only the incoming rows are written and they are merged on read, so the write cost scales
        with the update size rather than the table size. The table is periodically compacted into
        a full snapshot.
        """
        version = len(self._commits())
        if not version:
            self.commit(_get_top_row_per_key(rows, key, *order_by), label)
        elif version - self._last_whole(version) >= MAX_PENDING_UPSERTS:
            self.commit(_merged(self.read(), rows, key, *order_by), label)
        else:
            self._write(
                _get_top_row_per_key(rows, key, *order_by),
                _Commit(label, [key, *order_by]),
            )

    def add_once(self, rows: DataFrame, keys: Sequence[str], label: str) -> None:
        """Add ``rows`` to the running totals by ``keys``, unless ``label`` is already committed."""
        labels = self.labels()
        if label not in labels:
            combined_df = rows.unionByName(self.read()) if labels else rows
            sums = [
                F.sum(name).alias(name) for name in rows.columns if name not in keys
            ]
            self.commit(combined_df.groupBy(*keys).agg(*sums), label)

    def _commits(self) -> list[_Commit]:
        # Refresh the cached commit list only if it is empty or a newer version folder exists.
        if not self._known or files.exists(
            self.spark, self._folder(len(self._known) + 1)
        ):
            names = files.list_names(self.spark, files.join(self.path, "_commits"))
            markers = [name.split("-", 1) for name in names if not name.startswith(".")]
            self._known = [
                _Commit(unquote(label), prefix.split("+")[1:])
                for prefix, label in markers
            ]
        return self._known

    def _write(
        self, rows: DataFrame, commit: _Commit, validate: Callable | None = None
    ) -> int:
        version = len(self._commits()) + 1
        rows.write.mode("overwrite").parquet(self._folder(version))
        if validate:
            validate()
        prefix = "+".join([f"{version:010d}", *commit.merged_by])
        marker = f"{prefix}-{quote(commit.label, safe='')}"
        files.touch(self.spark, files.join(self.path, "_commits", marker))
        self._known.append(commit)
        return version

    def _last_whole(self, version: int) -> int:
        while self._known[version - 1].merged_by:
            version -= 1
        return version

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"version-{version:010d}")


def _get_top_row_per_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (key, *order_by)]
    top_rows = rows.groupBy(key).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_best")
    )
    return top_rows.select(key, "_best.*").select(rows.columns)


def _merged(
    target_df: DataFrame, updates_df: DataFrame, key: str, *order_by: str
) -> DataFrame:
    """Merge updates into the target, keeping the top row per updated key and all other rows."""
    updated_keys = updates_df.select(key).distinct()
    candidates_df = target_df.join(updated_keys, key, "left_semi").unionByName(
        updates_df
    )
    merged_df = target_df.join(updated_keys, key, "left_anti").unionByName(
        _get_top_row_per_key(candidates_df, key, *order_by)
    )
    return merged_df.select(target_df.columns)

"""Line-level deduplication across documents, using LSM-style sorted runs of line hashes."""

import re
import uuid
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.arrays import WHITESPACE
from screenlake.llm.frames import (
    with_lookup_columns,
    with_derived_columns,
    digest,
    deduplicate_by_key,
    text_or_empty,
)
from screenlake.operators.joins import skew_join, union_all
from screenlake.session import get_shuffle_partitions
from screenlake.sources import files
from screenlake.sources.scratch import ScratchTable, new_scratch_path

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SortedRun(NamedTuple):
    """Line hashes for batches ``first`` to ``last``, sorted within each of ``buckets`` files."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return (
            f"level{self.level}-batches{self.first}to{self.last}-buckets{self.buckets}"
        )


class LineRuns:
    """Incremental index from line ``hash`` to ``n_docs`` and the document that keeps the line.

    All runs use the same bucketing, so joining a batch against them shuffles only the batch. When
    a level reaches ``fan_in`` runs, they are compacted into one run at the next level, which keeps
    the run count logarithmic. An explicit ``folder`` can be reopened later: a run is live once
    fully written, until a compacted run supersedes it. Superseded runs are deleted only when using
    a scratch folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark, self._fan_in = spark, fan_in
        self._folder = folder or new_scratch_path(spark, "line-runs")
        self._is_scratch = not folder
        self.runs = self._live_runs()
        self._buckets = (
            self.runs[0].buckets if self.runs else get_shuffle_partitions(spark)
        )

    def add(self, lines: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``hash`` rows from documents not added before.

        Each hash not yet in the index is assigned to the largest ``doc_id`` containing it.
        """
        by_hash = lines.select("hash", F.col("doc_id").cast("long")).groupBy("hash")
        new_keepers = by_hash.agg(F.max("doc_id").alias("keeper"))
        for run in self.runs:
            new_keepers = new_keepers.join(
                self._read(run).hint("merge"), "hash", "left_anti"
            )
        doc_counts = by_hash.agg(F.count_distinct("doc_id").alias("n_docs"))
        batch_id = self.runs[-1].last + 1 if self.runs else 0
        entries = doc_counts.join(new_keepers.hint("merge"), "hash", "left")
        self.runs.append(
            self._write(entries, SortedRun(0, batch_id, batch_id, self._buckets))
        )
        self._compact()

    def totals(self, runs: list[SortedRun] | None = None) -> DataFrame:
        """Aggregate ``runs`` (all live runs by default) to one row per hash."""
        entries = union_all(self._read(run) for run in runs or self.runs)
        return entries.groupBy("hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _compact(self) -> None:
        while True:
            level = self.runs[-1].level
            level_runs = [run for run in self.runs if run.level == level]
            if len(level_runs) < self._fan_in:
                return
            merged = SortedRun(
                level + 1, level_runs[0].first, level_runs[-1].last, self._buckets
            )
            self.runs[-len(level_runs) :] = [
                self._write(self.totals(level_runs), merged)
            ]
            for run in level_runs if self._is_scratch else ():
                fs, hadoop_path = files.resolve_hadoop_path(
                    self._spark, self._path(run)
                )
                fs.delete(hadoop_path, True)

    def _path(self, run: SortedRun) -> str:
        return files.join(self._folder, run.name)

    def _live_runs(self) -> list[SortedRun]:
        committed = [
            SortedRun(*map(int, match.groups()))
            for name in files.list_names(self._spark, self._folder)
            if (
                match := re.fullmatch(
                    r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)", name
                )
            )
            and files.exists(self._spark, files.join(self._folder, name, "_SUCCESS"))
        ]
        live: list[SortedRun] = []
        for run in sorted(committed, key=lambda run: (run.first, -run.level)):
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def _write(self, entries: DataFrame, run: SortedRun) -> SortedRun:
        # Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        table = f"line_run_{uuid.uuid4().hex}"
        writer = entries.repartition(run.buckets, "hash").write
        writer.bucketBy(run.buckets, "hash").sortBy("hash").saveAsTable(
            table, format="parquet", mode="overwrite", path=self._path(run)
        )
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (hash BINARY, n_docs BIGINT, keeper BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=self._path(run),
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return entries


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``line`` number and ``hash`` for trimmed lines of at least ``min_length``."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(WHITESPACE))
    normalized = F.translate(stripped, _CAPITALS, _CAPITALS.lower())
    return lines.filter(F.length(stripped) >= min_length).select(
        "doc_id", "line", digest(normalized).alias("hash")
    )


def drop_common_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    folder: str | None = None,
) -> DataFrame:
    """Remove common lines from ``text``; add ``n_lines`` and ``dropped_lines`` (line numbers).

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line of
    at least ``min_length`` characters that appears in ``min_docs`` or more documents is kept only
    in the one with the largest ``doc_id``. Documents are indexed in ``batches`` by descending id;
    the number of batches does not affect the result. If ``folder`` is set, the index persists
    across calls: documents from earlier calls also count, and keep the lines they introduced.

    A null text counts as one empty line and stays null. Rows are deduplicated by ``doc_id``,
    keeping the greatest text. Rows with a null id are not counted and keep all their lines.
    """
    docs = deduplicate_by_key(docs)
    quantiles = [i / batches for i in range(batches)]
    lines = ScratchTable(
        line_hashes(docs, min_length), cuts=F.percentile_approx("doc_id", quantiles)
    )
    boundaries = sorted(set((lines.measured["cuts"] or [])[1:]), reverse=True)

    runs = LineRuns(docs.sparkSession, folder)
    for upper, lower in pairwise([None, *boundaries, None]):
        batch = (
            lines.rows if upper is None else lines.rows.filter(F.col("doc_id") <= upper)
        )
        runs.add(batch if lower is None else batch.filter(F.col("doc_id") > lower))

    common_hashes = runs.totals().filter(F.col("n_docs") >= min_docs)
    lines_to_drop = (
        skew_join(lines.rows, common_hashes, "hash")
        .filter("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )
    annotated = with_lookup_columns(
        docs,
        F.col("doc_id"),
        lines_to_drop,
        lambda row: {"dropped_lines": F.coalesce(row["lines"], F.array())},
    )
    return with_derived_columns(
        annotated, F.split(text_or_empty(), "\n"), _without_dropped_lines
    )


def _without_dropped_lines(lines: Column) -> dict[str, Column]:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
    )
    cleaned_text = F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
    return {
        "text": F.when(F.size("dropped_lines") > 0, cleaned_text).otherwise(
            F.col("text")
        ),
        "n_lines": F.size(lines).cast("long"),
    }

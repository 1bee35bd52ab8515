"""File stream sources, foreachBatch helpers and per-batch output storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from screenlake.operators.joins import union_all
from screenlake.sources import files
from screenlake.sources.schemas import Table
from screenlake.sources.scratch import ScratchTable

# Compaction fan-in: the number of batches, or of compacted folders, merged at each level.
MERGED_AT_ONCE = 16


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream raw rows from a table's ``parquet`` or ``tsv`` files as they arrive in a folder.

    ``options`` are passed to the file source; ``maxFilesPerTrigger`` limits the batch size. A TSV
    header that does not match the schema fails the stream, so columns are never mislabeled.
    """
    reader = spark.readStream.schema(table.raw_schema).options(**options)
    if file_format == "tsv":
        return reader.csv(
            str(folder), sep="\t", quote="", header=True, enforceSchema=False
        )
    return reader.format(file_format).load(str(folder))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so
    a heavily duplicated row does not skew a single task.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def foreach_batch_writer(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Build a writer that calls ``handler(df, batch_id)`` with each batch's new and updated rows.

    Each batch is materialized to scratch storage and read back in the caller's session. As a
    result, its stateful operators run only once, the planner knows its size, and adaptive query
    execution, which stateful streams disable, can handle skewed keys inside ``handler``.

    The checkpoint is stored under ``folder``. The session's configured state store is used.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = ScratchTable(batch_df)
        try:
            handler(table.read_with(spark), batch_id)
        finally:
            table.discard()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", files.join(folder, "checkpoint"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchLog:
    """A Parquet table partitioned by batch, so a replayed batch overwrites its own partition.

    Batch IDs are consecutive and start at 0. Completed batches are also compacted into tiers of
    larger folders, so the number of folders per read is logarithmic in the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        size = 1
        while batch_id and batch_id % (size * MERGED_AT_ONCE) == 0:
            size *= MERGED_AT_ONCE
        if size > 1 and not self._is_merged(batch_id - size, size):
            completed_df = self._read_range(batch_id - size, batch_id)
            completed_df.write.mode("overwrite").parquet(
                self._merged(batch_id - size, size)
            )
        rows.write.mode("overwrite").parquet(self._partition(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``, with a ``batch`` column."""
        if before is None:
            names = files.list_names(self._spark, self._path)
            batch_ids = [
                int(name.partition("=")[2])
                for name in names
                if name.startswith("batch=")
            ]
            before = max(batch_ids, default=-1) + 1
        return self._read_range(0, before)

    def _read_range(self, first: int, end: int) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        merged_paths, partition_paths = [], []
        while first < end:
            sizes = [MERGED_AT_ONCE**level for level in range(end.bit_length(), 0, -1)]
            aligned_sizes = (
                size for size in sizes if first % size == 0 and first + size <= end
            )
            size = next(
                (size for size in aligned_sizes if self._is_merged(first, size)), 1
            )
            if size > 1:
                merged_paths.append(self._merged(first, size))
            else:
                partition_paths.append(self._partition(first))
            first += size
        dfs = [self._spark.createDataFrame([], schema).filter(F.lit(False))]
        if merged_paths:
            dfs.append(self._spark.read.schema(schema).parquet(*merged_paths))
        if partition_paths:
            reader = self._spark.read.schema(schema).option("basePath", self._path)
            dfs.append(reader.parquet(*partition_paths))
        return union_all(dfs)

    def _merged(self, first: int, size: int) -> str:
        return files.join(f"{self._path}-merged", f"{first}-to-{first + size - 1}")

    def _is_merged(self, first: int, size: int) -> bool:
        return files.exists(
            self._spark, files.join(self._merged(first, size), "_SUCCESS")
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._partition(batch_id))

    def _partition(self, batch_id: int) -> str:
        return files.join(self._path, f"batch={batch_id}")


def get_latest_records(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record from the latest batch for each key, given rows from a ``BatchLog``."""
    value_columns = [name for name in log_df.columns if name not in (*keys, "batch")]
    latest_df = log_df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "batch").alias("row")
    )
    return latest_df.select(*keys, "row.*")

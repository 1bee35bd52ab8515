"""Intermediate tables in the cluster's shared folder, named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of an iterative job and tells
the planner its true size. Everything goes into one new subfolder per application, which is
removed when the application ends.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from screenlake.sources import files

_app_scratch_dirs: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root:
        return scratch_root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="screenlake-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    scratch_root = get_scratch_root(spark)
    if scratch_root not in _app_scratch_dirs:
        app_dir = files.join(scratch_root, f"screenlake-{uuid.uuid4().hex}")
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[scratch_root] = app_dir
    return _app_scratch_dirs[scratch_root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, valid until the application exits."""
    return files.join(_get_app_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


class ScratchTable:
    """A DataFrame written once to scratch storage and read back as ``rows``.

    Aggregates passed as keyword arguments are exposed in ``measured``. They are observed during
    the write along with ``count``, so a loop can check for convergence without an extra job.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._spark = rows.sparkSession
        self._path = new_scratch_path(self._spark, "table")
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        rows.observe(
            observation, F.count("*").alias("_count"), *metric_columns
        ).write.parquet(self._path)
        self.measured: dict[str, Any] = observation.get
        self.count: int = self.measured.pop("_count")
        self._schema = rows.schema
        self.rows = self.read_with(self._spark)

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session."""
        df = spark.read.schema(self._schema).parquet(self._path)
        # A constant false filter lets the optimizer prune operators that depend on an empty table.
        return df if self.count else df.filter(F.lit(False))

    def discard(self) -> None:
        """Delete this table's files. Call only when nothing will read them again."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage so that downstream steps avoid recomputation."""
    return ScratchTable(rows).rows


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the scratch root if it is not already set."""
    scratch_root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within each partition."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()

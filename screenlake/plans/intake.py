"""Ingest title files that have varying schemas and may contain malformed lines.

The input has one row per line: ``lineId`` (ascending within a file), ``fileName`` and ``line``.
The first non-blank line of each file is its header. Fields are tab-delimited, and quotes are
treated as literal characters.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions.values import known_text, whole_number
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import add_global_row_number
from screenlake.sources import files
from screenlake.sources.schemas import TITLES
from screenlake.sources.scratch import ScratchTable, materialize
from screenlake.sources.sinks import overwrite_parquet

log = logging.getLogger(__name__)

COLUMNS = [*TITLES.columns, "remark"]
_MAX_LOGGED_FILES = 20


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all plain or compressed files in a folder, numbered in file name order."""
    lines = spark.read.text(str(folder)).selectExpr(
        "_metadata.file_name AS fileName",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    numbered = add_global_row_number(lines, ["fileName", "block", "place"], "lineId")
    return numbered.select("lineId", "fileName", "line")


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and rejected tables written by ``LineBatch.validate``."""

    accepted: DataFrame
    rejected: DataFrame


class LineBatch:
    """A batch of raw lines, each parsed using the header of its source file."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.filter(F.col("line").rlike("[^ \t]"))
        header_names = F.split("header", "\t")
        column_indexes = [
            (F.array_position(header_names, name) - 1).cast("int").alias(name)
            for name in COLUMNS
        ]
        self._layouts = ScratchTable(
            self._lines.groupBy("fileName")
            .agg(F.min_by("line", "lineId").alias("header"))
            .withColumns(
                {"width": F.size(header_names), "places": F.struct(*column_indexes)}
            ),
            without_key=F.count_if(F.col("places.tconst") < 0),
        )

    def files_without_key(self) -> DataFrame:
        """Return the files that are skipped because their header has no ``tconst`` column."""
        return self._layouts.rows.filter(F.col("places.tconst") < 0).select("fileName")

    def warn_of_files_without_key(self) -> None:
        num_files = self._layouts.measured["without_key"]
        if num_files:
            files_to_log = (
                self.files_without_key().orderBy("fileName").take(_MAX_LOGGED_FILES)
            )
            file_names = ", ".join(row.fileName for row in files_to_log)
            log.warning(
                "%d file(s) lack the column tconst and give no rows: %s",
                num_files,
                file_names,
            )

    def _records(self) -> DataFrame:
        """Parse non-header lines into one string column per field, plus their file's layout."""
        parsed = (
            skew_join(self._lines, self._layouts.rows, "fileName")
            .filter(F.col("line") != F.col("header"))
            .withColumn("fields", F.split("line", "\t"))
        )
        return parsed.selectExpr(
            "*", *(f"get(fields, places.{name}) AS {name}" for name in COLUMNS)
        )

    def load(self) -> DataFrame:
        """Parse lines permissively into typed rows; missing fields and invalid numbers are null."""
        records = self._records().filter(F.col("places.tconst") >= 0)
        return TITLES.typed(records.select("fileName", *COLUMNS), verbatim=["fileName"])

    def validate(self, folder: str) -> ValidationResult:
        """Write valid lines to ``accepted`` as typed rows, the rest to ``rejected`` with a reason.

        Both tables are overwritten. If valid lines share a key, only the first is accepted.
        """
        int_cols = [
            name for name, data_type in TITLES.columns.items() if data_type == "int"
        ]
        malformed_flags = [
            known_text(name).isNotNull() & whole_number(name).isNull()
            for name in int_cols
        ]
        reject_reason = (
            F.when(F.col("places.tconst") < 0, "no_key_column")
            .when(F.size("fields") < F.col("width"), "too_few_fields")
            .when(F.size("fields") > F.col("width"), "too_many_fields")
            .when(known_text("tconst").isNull(), "missing_key")
            .when(F.greatest(*malformed_flags), "bad_number")
        )
        audit_cols = ["lineId", "fileName", "reason", "line"]
        checked_df = materialize(
            self._records()
            .withColumn("reason", reject_reason)
            .select(*audit_cols, *COLUMNS)
        )
        valid_df = checked_df.filter(F.col("reason").isNull())
        first_line_ids = (
            valid_df.groupBy("tconst")
            .agg(F.min("lineId").alias("lineId"))
            .select("lineId")
        )
        accepted_df = TITLES.typed(
            valid_df.join(first_line_ids, "lineId", "left_semi").select(*COLUMNS)
        )
        remaining_df = checked_df.join(first_line_ids, "lineId", "left_anti").select(
            *audit_cols
        )
        rejected_df = remaining_df.fillna({"reason": "repeated_key"})
        return ValidationResult(
            overwrite_parquet(accepted_df, files.join(folder, "accepted")),
            overwrite_parquet(rejected_df, files.join(folder, "rejected")),
        )

"""CSV and Parquet sinks that write results and read them back."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenlake.functions.values import MISSING

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
ROWS_PER_CSV_FILE = 5_000_000


@dataclass(frozen=True)
class CsvFormat:
    """Spark CSV options, shared by the writer and reader to keep them consistent."""

    options: Mapping[str, str | bool]

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as CSV, overwriting ``path``.

        If ``df`` is sorted, reading the files in name order preserves the sort order.
        """
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).options(
            **self.options
        )
        writer.mode("overwrite").csv(str(path))

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(multiLine=True, **self.options)
            .csv(str(path))
        )


# Round-trips losslessly. Only the literal \N is read as null, and typed tables never contain it.
LOSSLESS_CSV = CsvFormat(
    {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": MISSING,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
)

# Spark's defaults: no header, surrounding whitespace is trimmed, and all-null rows may be dropped.
PLAIN_CSV = CsvFormat({})


def overwrite_csv(
    df: DataFrame, path: str, csv_format: CsvFormat = LOSSLESS_CSV
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return the data read back from it."""
    csv_format.write(df, path)
    return csv_format.read(df.sparkSession, path, df.schema)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the data read back from it."""
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))

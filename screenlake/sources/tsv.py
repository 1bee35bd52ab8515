"""Reader and writer for TSV dump files, plain or compressed."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from screenlake.functions.values import MISSING, quoted
from screenlake.sources import files
from screenlake.sources.schemas import CatalogError, require_columns
from screenlake.sources.sinks import CsvFormat

_DUMP_FORMAT = CsvFormat(
    {
        "sep": "\t",
        "header": True,
        "compression": "gzip",
        "quote": "",
        "escapeQuotes": False,
        "nullValue": MISSING,
        "emptyValue": MISSING,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzipped TSV dump files, overwriting ``path``.

    The format has no quoting, so tabs and line breaks within values are replaced with spaces.
    """
    sanitized_columns = [
        F.translate(quoted(name), "\t\r\n", "   ").alias(name) for name in df.columns
    ]
    _DUMP_FORMAT.write(df.select(*sanitized_columns), path)


def read_tsv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    quote: str = "",
    file_listing: Sequence[files.FileInfo] | None = None,
) -> DataFrame:
    """Read a TSV file or folder as string columns, named according to each file's header.

    Spark applies a CSV schema by position, so files are grouped by header and each group is
    scanned separately. Short rows are padded with nulls and extra fields are dropped. Quoting is
    disabled unless ``quote`` is set, because titles contain unbalanced quotes. Pass
    ``file_listing`` to reuse an existing listing.

    Raises ``CatalogError`` if no file has a header, or a file lacks any of ``required_columns``.
    """
    paths = [
        file.path for file in file_listing or files.data_files(spark, path) if file.size
    ]
    paths_by_header = defaultdict(list)
    for file_path, header in zip(paths, files.read_first_lines(spark, paths)):
        if header is not None:
            paths_by_header[header].append(file_path)
    if not paths_by_header:
        raise CatalogError(f"there is no tab-separated file with a header at {path}")

    dfs = []
    for header, group_paths in paths_by_header.items():
        column_names = _parse_header(header, quote)
        require_columns(column_names, required_columns, group_paths[0])
        dfs.append(_scan(spark, group_paths, column_names, quote))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _parse_header(header: str, quote: str) -> list[str]:
    if quote:
        return next(csv.reader([header], delimiter="\t", quotechar=quote))
    return header.split("\t")


def _scan(
    spark: SparkSession, paths: list[str], column_names: list[str], quote: str
) -> DataFrame:
    """Read files that share a header, keeping the first of any duplicate column names."""
    schema = StructType(
        [StructField(f"_{index}", StringType()) for index in range(len(column_names))]
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    raw_df = spark.read.csv(escaped_paths, schema, sep="\t", quote=quote, header=True)
    unique_names = [name for name in dict.fromkeys(column_names) if name]
    return raw_df.select(
        *(f"_{column_names.index(name)}" for name in unique_names)
    ).toDF(*unique_names)

"""Convert a compressed text dump to typed Parquet tables that later jobs can read in parallel."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions.values import quoted
from screenlake.operators.joins import union_all
from screenlake.session import run_concurrently
from screenlake.sources.catalog import Catalog, parquet_path
from screenlake.sources.files import FileInfo
from screenlake.sources.schemas import DUMP_TABLES, Table

# Gzip files are not splittable. Above this size, repartition after reading to regain parallelism.
LARGE_GZIP_BYTES = 32 << 20


def repartition_large_gzip(
    df: DataFrame, source_files: Sequence[FileInfo], large_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Repartition if a gzip file exceeds both ``large_bytes`` and the gzip input size per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    gzip_sizes = [file.size for file in source_files if file.name.endswith(".gz")]
    if max(gzip_sizes, default=0) <= max(large_bytes, sum(gzip_sizes) / cores):
        return df
    return df.repartition(max(cores, sum(gzip_sizes) // large_bytes))


def convert_dump_to_parquet(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tables: Sequence[Table] = DUMP_TABLES,
    quote: str = "",
) -> Catalog:
    """Write each dump table as typed Parquet, overwriting existing output, and return its catalog.

    All rows and columns are preserved. Missing files or columns raise ``CatalogError`` before
    anything is written.
    """
    dump = Catalog.from_dump(spark, input_folder, quote=quote)
    raw_dfs = {table.name: dump.raw(table) for table in tables}

    def convert_table(table: Table) -> None:
        typed_df = table.typed_for_storage(
            repartition_large_gzip(raw_dfs[table.name], dump.files_of(table))
        )
        typed_df.write.mode("overwrite").parquet(parquet_path(output_folder, table))

    run_concurrently(spark, convert_table, tables)
    return Catalog.open(spark, output_folder)


def compute_control_totals(
    catalog: Catalog, tables: Iterable[Table] = DUMP_TABLES
) -> DataFrame:
    """Return reconciliation totals per table: row count, null count, integer sum, text length."""
    return union_all(
        _totals(catalog.typed(table)).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def _totals(df: DataFrame) -> DataFrame:
    def build_sum_expr(template: str, type_filter: str | None = None) -> str:
        names = [
            quoted(name)
            for name, data_type in df.dtypes
            if type_filter in (None, data_type)
        ]
        return " + ".join(
            ["0L", *(f"coalesce(sum({template.format(name)}), 0)" for name in names)]
        )

    return df.selectExpr(
        "count(*) AS row_count",
        f"{build_sum_expr('int({} IS NULL)')} AS null_values",
        f"{build_sum_expr('{}', 'int')} AS integer_sum",
        f"{build_sum_expr('length({})', 'string')} AS text_length",
    )

"""Generate the standard reports from a TSV dump, writing one CSV folder per report."""

import hashlib
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.analyses import standard
from screenlake.operators.inspection import preview
from screenlake.plans.conversion import repartition_large_gzip
from screenlake.session import run_concurrently
from screenlake.sources import files
from screenlake.sources.catalog import Catalog, Dump
from screenlake.sources.schemas import DUMP_TABLES, RATINGS, TITLES, Table
from screenlake.sources.scratch import ScratchTable
from screenlake.sources.sinks import LOSSLESS_CSV, CsvFormat

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, required columns per table and optional sort order.

    ``order`` names a descending sort column followed by an ascending one. If ``reads_text`` is
    set, the report is always built from the raw dump, never from already typed tables.
    """

    build: Callable[[Catalog], DataFrame]
    needs: Mapping[str, Sequence[str]]
    order: tuple[str, str] | None = None
    reads_text: bool = False


_DECADE_CHART_COLUMNS = {
    "title_basics": ["tconst", "primaryTitle", "startYear"],
    "title_ratings": ["tconst", "averageRating"],
}

REPORTS = {
    "titles_in_region": Report(
        lambda catalog: standard.titles_in_region(catalog.aliases()),
        {"title_akas": ["title", "region"]},
    ),
    "people_born_between": Report(
        lambda catalog: standard.people_born_between(catalog.people()),
        {"name_basics": ["primaryName", "birthYear"]},
    ),
    "long_titles": Report(
        lambda catalog: standard.long_titles(catalog.titles()),
        {"title_basics": ["titleType", "primaryTitle", "runtimeMinutes"]},
    ),
    "cast_roles": Report(
        lambda catalog: standard.cast_roles(
            catalog.titles(), catalog.credits(), catalog.people()
        ),
        {
            "title_basics": ["tconst", "primaryTitle"],
            "title_principals": ["tconst", "nconst", "category", "characters"],
            "name_basics": ["nconst", "primaryName"],
        },
    ),
    "adult_titles_by_region": Report(
        lambda catalog: standard.adult_titles_by_region(
            catalog.titles(), catalog.aliases()
        ),
        {"title_basics": ["tconst", "isAdult"], "title_akas": ["titleId", "region"]},
        order=("total", "region"),
    ),
    "series_by_episodes": Report(
        lambda catalog: standard.series_by_episodes(
            catalog.titles(), catalog.episodes()
        ),
        {
            "title_basics": ["tconst", "primaryTitle"],
            "title_episode": ["tconst", "parentTconst"],
        },
        order=("episodes", "primaryTitle"),
    ),
    "top_titles_by_decade": Report(
        lambda catalog: standard.top_titles_by_decade(
            catalog.titles(), catalog.ratings()
        ),
        _DECADE_CHART_COLUMNS,
        order=("decade", "row_num"),
    ),
    "top_titles_by_genre": Report(
        lambda catalog: standard.top_titles_by_genre(
            catalog.titles(), catalog.ratings()
        ),
        {
            "title_basics": ["tconst", "primaryTitle", "genres"],
            "title_ratings": ["tconst", "averageRating"],
        },
        order=("genre", "row_num"),
    ),
    "top_titles_by_known_decade": Report(
        lambda catalog: standard.top_titles_by_decade(
            catalog.titles(), catalog.ratings(), keep_unknown=False
        ),
        _DECADE_CHART_COLUMNS,
        order=("decade", "row_num"),
    ),
    "top_titles_text_order": Report(
        lambda dump: standard.top_titles_text_order(
            dump.raw(TITLES), dump.raw(RATINGS)
        ),
        {
            "title_basics": ["tconst", "primaryTitle", "startYear", "genres"],
            "title_ratings": ["tconst", "averageRating"],
        },
        order=("label", "row_num"),
        reads_text=True,
    ),
}

_OPTIONAL_REPORTS = ("top_titles_by_known_decade", "top_titles_text_order")
DEFAULT_REPORTS = tuple(name for name in REPORTS if name not in _OPTIONAL_REPORTS)


@dataclass(frozen=True)
class WrittenReport:
    """A report's output path, the rows read back from it, and whether prior output was reused."""

    name: str
    path: str
    rows: DataFrame
    reused: bool


def run_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    names: Sequence[str] | None = None,
    *,
    resume: bool = False,
    preview_rows: int = 10,
    at_once: int = 4,
    quote: str = "",
    csv: CsvFormat = LOSSLESS_CSV,
) -> list[WrittenReport]:
    """Write each selected report to a folder named after it, overwriting existing output.

    If ``names`` is omitted, the default reports run and all seven tables are loaded. Otherwise,
    only the files those reports require are opened. Missing files or columns raise
    ``CatalogError`` before anything is written. Loaded tables are registered as SQL views under
    their names. Unless ``preview_rows`` is 0, table schemas and the first rows of each table and
    report are printed.

    With ``resume``, reports already marked complete for the same input files are skipped.
    """
    selected = list(dict.fromkeys(DEFAULT_REPORTS if names is None else names))
    unknown = [name for name in selected if name not in REPORTS]
    if unknown:
        raise ValueError(
            f"unknown report(s) {', '.join(unknown)}; there are {', '.join(REPORTS)}"
        )

    required_columns = _get_required_columns(selected)
    tables = [
        table for table in DUMP_TABLES if names is None or required_columns[table.name]
    ]
    dump = Catalog.from_dump(spark, input_folder, required_columns, quote)
    dump.register_views(tables)
    if preview_rows:
        for table in tables:
            _show_table(table.name, spark.table(table.name), preview_rows)

    inputs = {table.name: dump.files_of(table) for table in tables}
    folders = {
        name: _ReportFolder(
            spark,
            files.join(output_folder, name),
            made_from=(
                [inputs[table] for table in REPORTS[name].needs],
                quote,
                dict(csv.options),
            ),
        )
        for name in selected
    }
    pending = [
        name for name in selected if not (resume and folders[name].is_complete())
    ]
    with _stage_shared_tables(spark, dump, pending) as catalog:

        def write_report(name: str) -> None:
            report = REPORTS[name]
            csv.write(
                report.build(dump if report.reads_text else catalog), folders[name].path
            )
            folders[name].mark_complete()
            log.info("wrote %s", folders[name].path)

        run_concurrently(spark, write_report, pending, at_once)

    results = []
    for name, folder in folders.items():
        report_df = csv.read(spark, folder.path, REPORTS[name].build(dump).schema)
        results.append(
            WrittenReport(name, folder.path, report_df, reused=name not in pending)
        )
        if preview_rows:
            _show_report(results[-1], preview_rows)
    return results


class _ReportFolder:
    """A report's output folder, with a completion marker tied to its inputs and output files."""

    def __init__(self, spark: SparkSession, path: str, made_from: object):
        self._spark = spark
        self.path = path
        self._made_from = made_from

    def is_complete(self) -> bool:
        return files.exists(self._spark, self._marker())

    def mark_complete(self) -> None:
        files.touch(self._spark, self._marker())

    def _marker(self) -> str:
        manifest = [
            (file.name, file.size) for file in files.data_files(self._spark, self.path)
        ]
        digest = hashlib.sha256(repr((self._made_from, manifest)).encode()).hexdigest()
        return files.join(self.path, f"_COMPLETE-{digest}")


def _get_required_columns(names: Iterable[str]) -> dict[str, list[str]]:
    requirements = [REPORTS[name].needs for name in names]
    return {
        table.name: [
            column
            for column in table.columns
            if any(
                column in requirement.get(table.name, ())
                for requirement in requirements
            )
        ]
        for table in DUMP_TABLES
    }


@contextmanager
def _stage_shared_tables(
    spark: SparkSession, dump: Dump, names: Sequence[str]
) -> Iterator[Catalog]:
    """Yield a catalog in which tables used by several reports are decompressed and cast once."""
    required_columns = _get_required_columns(names)
    usage_counts = Counter(table for name in names for table in REPORTS[name].needs)
    shared = [table for table in DUMP_TABLES if usage_counts[table.name] > 1]

    def read_raw(table: Table) -> DataFrame:
        return repartition_large_gzip(
            dump.raw(table).select(required_columns[table.name]), dump.files_of(table)
        )

    def stage_table(table: Table) -> tuple[str, ScratchTable]:
        return table.name, ScratchTable(table.typed_for_storage(read_raw(table)))

    staged = dict(run_concurrently(spark, stage_table, shared))
    try:
        yield Catalog(
            lambda table: (
                staged[table.name].rows if table in shared else read_raw(table)
            )
        )
    finally:
        for table in staged.values():
            table.discard()


def _show_table(name: str, df: DataFrame, n: int) -> None:
    print(f"Table {name}")
    df.printSchema()
    df.show(n)


def _show_report(report: WrittenReport, n: int) -> None:
    sort_keys = REPORTS[report.name].order
    order = (
        [F.desc_nulls_last(sort_keys[0]), F.asc_nulls_last(sort_keys[1])]
        if sort_keys
        else []
    )
    print(f"Report {report.name}")
    preview(report.rows, n, order).show(n)

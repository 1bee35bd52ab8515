"""Entry points that run the batch jobs against the catalog in a folder.

Jobs write to ``output``, which defaults to a scratch folder kept until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from screenlake.analyses import readings, searches
from screenlake.plans import editions, exports, intake, upkeep, warehouse
from screenlake.sources import files
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import (
    ACTING_CATEGORIES,
    CREDITS,
    TITLE_LINES,
    CatalogError,
)
from screenlake.sources.scratch import new_scratch_path
from screenlake.sources.sinks import LOSSLESS_CSV, overwrite_parquet
from screenlake.sources.versioned import VersionedTable


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def load_title_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load incoming title files into one typed table, regardless of their column order.

    The only output written is the list of files skipped for lacking the key column.
    """
    batch = intake.LineBatch(Catalog.open(spark, folder).raw(TITLE_LINES))
    batch.warn_of_files_without_key()
    LOSSLESS_CSV.write(batch.files_without_key(), _resolve_output_path(spark, output))
    return batch.load()


def quarantine_title_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the accepted and rejected lines of incoming title files; return the rejected ones."""
    batch = intake.LineBatch(Catalog.open(spark, folder).raw(TITLE_LINES))
    return batch.validate(_resolve_output_path(spark, output)).rejected


def export_aliases_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all aliases as CSV that round-trips losslessly."""
    return exports.export_aliases_csv(
        Catalog.open(spark, folder).aliases(), _resolve_output_path(spark, output)
    )


def export_sorted_titles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all titles as globally sorted CSV with a row number."""
    catalog = Catalog.open(spark, folder)
    return exports.export_sorted_titles(
        catalog.titles(), catalog.ratings(), _resolve_output_path(spark, output)
    )


def character_roles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one row per person, title and character, and quarantine malformed character lists."""
    credits = Catalog.open(spark, folder).credits(category=ACTING_CATEGORIES)
    return exports.export_character_roles(credits, _resolve_output_path(spark, output))


def title_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one nested record per title."""
    catalog = Catalog.open(spark, folder)
    credits = CREDITS.typed(catalog.raw(CREDITS), verbatim=["ordering"])
    records = exports.title_records(
        catalog.titles(),
        catalog.ratings(),
        catalog.episodes(),
        catalog.aliases(),
        credits,
        catalog.people(),
    )
    return overwrite_parquet(records, _resolve_output_path(spark, output))


def title_credit_pages(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write each title's credits in pages of bounded size."""
    catalog = Catalog.open(spark, folder)
    credits = CREDITS.typed(catalog.raw(CREDITS), verbatim=["ordering"])
    pages = exports.paginate_title_credits(
        catalog.titles(), credits, catalog.people(), **options
    )
    return overwrite_parquet(pages, _resolve_output_path(spark, output))


def title_search_index(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write an inverted index of all title names and return each word's top titles by votes."""
    catalog = Catalog.open(spark, folder)
    index = exports.build_search_index(
        catalog.titles(),
        catalog.aliases(),
        catalog.ratings(),
        _resolve_output_path(spark, output),
    )
    return exports.summarize_index(index, **options)


def search_titles(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write the inverted index and run every logged search query against it."""
    catalog = Catalog.open(spark, folder)
    index = exports.build_search_index(
        catalog.titles(),
        catalog.aliases(),
        catalog.ratings(),
        _resolve_output_path(spark, output),
    )
    return searches.run_batch_search(
        catalog.searches(), index, catalog.titles(), **options
    )


def publish_dump_without_adult_titles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a dump without adult titles and their dependent rows, and return its lines."""
    catalog = Catalog.open(spark, folder)
    output_path = _resolve_output_path(spark, output)
    return editions.to_dump_lines(
        editions.write_dump_without_adult_titles(catalog, output_path)
    )


def consolidate_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the catalog with duplicate titles merged, and return a summary per title."""
    return editions.merge_duplicate_titles(
        Catalog.open(spark, folder), _resolve_output_path(spark, output)
    )


def build_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the catalog into a star schema with stable surrogate keys; return resolved credits."""
    star_schema = warehouse.StarSchema(spark, _resolve_output_path(spark, output))
    star_schema.load(Catalog.open(spark, folder))
    return star_schema.resolved_credits()


def rating_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each title's rating history as validity intervals (SCD Type 2)."""
    history = readings.rating_history(Catalog.open(spark, folder).readings())
    return overwrite_parquet(history, _resolve_output_path(spark, output))


def merge_title_dump(
    spark: SparkSession, folder: str, output: str | None = None, confirm: bool = True
) -> DataFrame:
    """Initialize the titles table, merge the next dump into it, and return the result.

    With ``confirm``, the merge is run a second time to verify that it is idempotent.
    """
    catalog = Catalog.open(spark, folder)
    table = VersionedTable(spark, _resolve_output_path(spark, output))
    upkeep.initialize_titles(table, catalog.titles())
    merge_result = upkeep.merge_title_dump(table, catalog.next_titles())
    if (
        confirm
        and upkeep.merge_title_dump(table, catalog.next_titles()) != merge_result
    ):
        raise CatalogError(f"merging again changed {table.path}")
    return table.read()


def refresh_region_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize adult release totals per region and refresh them from the changed titles."""
    catalog = Catalog.open(spark, folder)
    titles = catalog.titles()
    aliases = catalog.aliases()
    table = VersionedTable(spark, _resolve_output_path(spark, output))
    upkeep.initialize_region_totals(table, titles, aliases)
    upkeep.refresh_region_totals(table, titles, catalog.next_titles(), aliases)
    return table.read()


def upsert_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize the ratings table, upsert updates in weekly batches, and return the result."""
    catalog = Catalog.open(spark, folder)
    output_path = _resolve_output_path(spark, output)
    table = VersionedTable(spark, files.join(output_path, "ratings"))
    upkeep.initialize_ratings(table, catalog.ratings())
    upkeep.upsert_weekly(
        table, catalog.readings(), files.join(output_path, "quarantine")
    )
    return table.read().drop("updateId")

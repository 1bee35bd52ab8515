"""Streaming cast list, appended to as credit files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from screenlake.analyses.standard import played_roles, join_title_and_person_names
from screenlake.sources import files
from screenlake.sources.schemas import CREDITS
from screenlake.streaming.batches import (
    BatchLog,
    foreach_batch_writer,
    deduplicate_stream,
)

_COLUMNS = ["tconst", "ordering", "primaryName", "primaryTitle", "characters"]


class CastList:
    """Acting credits with a known role, deduplicated within and across batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = ", ".join(f"{name} string" for name in _COLUMNS)
        self._roles = BatchLog(spark, files.join(folder, "roles"), schema)

    def writer(
        self, credits_df: DataFrame, titles_df: DataFrame, people_df: DataFrame
    ) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._roles.write(
                join_title_and_person_names(batch_df, titles_df, people_df).select(
                    _COLUMNS
                ),
                batch_id,
            )

        roles_df = played_roles(CREDITS.typed(credits_df, verbatim=["ordering"]))
        deduplicated_df = deduplicate_stream(
            roles_df.select("tconst", "ordering", "nconst", "characters")
        )
        return foreach_batch_writer(deduplicated_df, append_batch, self._folder)

    def read(self) -> DataFrame:
        return self._roles.read().select(_COLUMNS)

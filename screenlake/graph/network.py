"""The bipartite graph of people and titles, partitioned for message passing along its links."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.session import get_shuffle_partitions
from screenlake.sources.scratch import materialize

_MIN_LINKS_PER_PARTITION = 50_000
_PARTS_PER_PARTITION = 4


class _PartitionedLinks:
    """Links partitioned once by one endpoint, so that later joins do not reshuffle them.

    To avoid skew, the links of a hot key are salted into several buckets, and its value is
    replicated to each bucket.
    """

    def __init__(self, links: DataFrame, total: int, end: str, other_end: str):
        self._end = end
        avg_partition_size = total / get_shuffle_partitions(links.sparkSession)
        links_per_partition = max(avg_partition_size, _MIN_LINKS_PER_PARTITION)
        num_buckets = F.ceil(
            F.count("*") * _PARTS_PER_PARTITION / links_per_partition
        ).cast("int")
        hot_keys = (
            links.groupBy(end).agg(num_buckets.alias("_parts")).filter("_parts > 1")
        )
        # Safe to broadcast: each hot key overflows a bucket, so there are fewer of them than buckets.
        self._hubs = F.broadcast(materialize(hot_keys))
        self.links = (
            self._with_parts(links)
            .select(end, other_end, F.pmod(F.hash(other_end), "_parts").alias("_part"))
            .repartition(max(math.ceil(total / links_per_partition), 1), end, "_part")
            .sortWithinPartitions(end, "_part")
            .persist()
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, self._end, "left").fillna({"_parts": 1})

    def send(self, values: DataFrame) -> DataFrame:
        replicated = self._with_parts(values).selectExpr(
            *values.columns, "explode(sequence(0, _parts - 1)) AS _part"
        )
        return self.links.join(replicated, [self._end, "_part"]).drop("_part")


class Network:
    """Context manager for passing values along ``links``, the distinct title-person pairs.

    The links are cached until the context exits. They should be materialized, so that a partition
    lost to an executor failure is cheap to recompute.
    """

    def __init__(self, links: DataFrame):
        links, total = links.select("tconst", "nconst"), links.count()
        self._people = _PartitionedLinks(links, total, "nconst", "tconst")
        self._titles = _PartitionedLinks(links, total, "tconst", "nconst")

    def to_titles(self, person_values: DataFrame) -> DataFrame:
        """Join each person's row to all of their titles, adding ``tconst``."""
        return self._people.send(person_values)

    def to_people(self, title_values: DataFrame) -> DataFrame:
        """Join each title's row to all of its people, adding ``nconst``."""
        return self._titles.send(title_values)

    def __enter__(self) -> "Network":
        return self

    def __exit__(self, *exc_info) -> None:
        self._people.links.unpersist()
        self._titles.links.unpersist()

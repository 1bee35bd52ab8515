from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports shuffle bytes written since its last call or test start."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))
    seen_files = set()

    def get_new_shuffle_bytes() -> int:
        total_bytes = 0
        for path in {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        } - seen_files:
            seen_files.add(path)
            try:
                total_bytes += path.stat().st_size
            except FileNotFoundError:
                continue
        return total_bytes

    get_new_shuffle_bytes()
    return get_new_shuffle_bytes


@pytest.fixture
def credits(spark):
    """Return 40,000 synthetic credits: 4,000 titles with ten each, from one of 20 actor groups."""
    return spark.range(40_000, numPartitions=2).selectExpr(
        "concat('t', id div 10) AS tconst",
        "string(id % 10) AS ordering",
        "concat('n', id div 10 % 20, '-', pmod(hash(id), 50)) AS nconst",
        "'actor' AS category",
        "'' AS job",
        "'' AS characters",
    )

"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from snaptrack.plans.store import remove_own
from snaptrack.session import work_folder

# Shuffle files go as soon as a table is written: nothing reads them again.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Texts can be long, and Python and the JVM both hold a whole batch of them.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def _written(df: DataFrame, path: str, settings: dict[str, str]) -> DataFrame:
    """Write ``df`` under these session settings and read it back."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str, texts: bool = False) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which also cuts its lineage.

    Results are lazy and may read the table later, so it stays until the folder is cleared. With
    ``texts``, Python functions get their rows in small batches.
    """
    return _written(df, work_folder(df.sparkSession, name),
                    WRITING | SMALL_BATCHES if texts else WRITING)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed when the block is left.

    Python functions get their rows in small batches.
    """
    made = []

    def kept(df: DataFrame, name: str) -> DataFrame:
        made.append((df.sparkSession, work_folder(df.sparkSession, name)))
        return _written(df, made[-1][1], WRITING | SMALL_BATCHES)

    try:
        yield kept
    finally:
        for spark, path in made:
            remove_own(spark, path)

"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, computed once: written to a new folder that all
    executors share and read from there.  Later steps neither repeat the work
    nor lose it with an executor."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

"""A streaming source that asks for data at fixed intervals instead of waiting for files to land.

Its offsets are numbers of intervals since 1970.  Spark keeps them in the stream's
checkpoint, so a restarted stream asks for the next interval and repeats no finished one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Asks for everything from one time (epoch seconds) up to, not including, another.
Fetch = Callable[[int, int], Iterator[pa.RecordBatch]]


@dataclass
class Interval(InputPartition):
    """Seconds since 1970, start included, end excluded."""

    start: int
    end: int


def polling_source(name: str, schema: StructType, fetch: Fetch, every: int, first: int, requests: int = 16) -> type[DataSource]:
    """A data source class that calls ``fetch`` on executors for every ``every`` seconds that have passed since ``first``.

    A stream that is behind asks for several intervals at once, in at most ``requests``
    parallel requests.  The option ``until`` (epoch seconds) stands for the present.
    """

    class Reader(DataSourceStreamReader):
        def __init__(self, until: str | None):
            self.until = until

        def initialOffset(self) -> dict:
            return {"interval": first // every}

        def latestOffset(self) -> dict:
            return {"interval": max(first, int(self.until or time.time())) // every}

        def partitions(self, start: dict, end: dict) -> list[Interval]:
            low, high = start["interval"], end["interval"]
            size = max(1, -(-(high - low) // requests))
            return [Interval(i * every, min(i + size, high) * every) for i in range(low, high, size)]

        def read(self, partition: Interval) -> Iterator[pa.RecordBatch]:
            return fetch(partition.start, partition.end)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return schema

        def streamReader(self, schema: StructType) -> Reader:
            return Reader(self.options.get("until"))

    return Source


def poll(spark: SparkSession, source: type[DataSource], until: int | None = None) -> DataFrame:
    """The stream of a polling source's answers."""
    spark.dataSource.register(source)
    reader = spark.readStream.format(source.name())
    return (reader if until is None else reader.option("until", until)).load()

"""Exactly-once table maintenance from Structured Streaming micro-batches.

Each micro-batch writes its rows to its own folder, ``<root>/epoch=<batch id>``,
with overwrite.  A batch that is replayed after a failure has the same id and
the same input (the file source's offsets are checkpointed), so it rewrites
the same folder: nothing is lost or doubled.  In update mode, a stateful
aggregation emits the new value of every key that a batch changed, so a key's
current value is the one in its greatest batch (``latest``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_glob(folder: str, name: str) -> str:
    """A stream source path matching the table ``<folder>/<name>.parquet``
    whether it is one file or a folder of part files."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


class EpochLog:
    """Per-batch output folders under ``root`` and their resolution."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/epoch={batch_id}")

    def read(self) -> DataFrame:
        """Rows of every batch, with its id as ``epoch``."""
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{self.schema}, epoch bigint")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        rows = self.read()
        values = [c for c in rows.columns if c not in keys and c != "epoch"]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
                .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

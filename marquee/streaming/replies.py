"""Streaming jobs over raw replies as they arrive.

- ``quarantine``: rejected replies to a Parquet file sink (stateless; the
  sink's own commit log makes it exactly-once);
- ``status_counts``: replies per feed, status and UTC hour, a stateful
  aggregation without a watermark, so a late reply still counts in its own
  hour; state holds one row per (feed, status, hour);
- ``accepted_pages``: per (snapshot_id, page) the winning accepted reply, a
  stateful ``max_by`` whose state holds one row per page.

Every query runs with a checkpoint location, so a restart resumes from the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.dates import utc_hour
from marquee.sources.replies import accepted_list_replies, body_records, quarantine_rows
from marquee.streaming.epochs import EpochLog, run_to_end

STATUS_COUNTS_SCHEMA = "feed string, status int, fetch_hour timestamp, replies bigint"
ACCEPTED_SCHEMA = "snapshot_id bigint, page bigint, response_id bigint, record_count int"


def _source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def quarantine(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Divert rejected replies into the quarantine table at ``out``."""
    rejected = quarantine_rows(_source(spark, source, schema, files_per_batch))
    query = (rejected.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out)


def status_counts(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Replies per feed, status and UTC hour, late replies included."""
    log = EpochLog(spark, out, STATUS_COUNTS_SCHEMA)
    replies = _source(spark, source, schema, files_per_batch)
    counts = (replies.groupBy("feed", "status", utc_hour("fetched_at").alias("fetch_hour"))
              .agg(F.count(F.lit(1)).alias("replies")))
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(log.write_batch).trigger(availableNow=True).start())
    run_to_end(query)
    return log.latest(["feed", "status", "fetch_hour"])


def accepted_pages(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """The latest accepted list reply per (snapshot_id, page)."""
    log = EpochLog(spark, out, ACCEPTED_SCHEMA)
    good = accepted_list_replies(_source(spark, source, schema, files_per_batch))
    winner = F.max_by(F.struct("response_id", F.size(body_records(F.col("_v"))).alias("record_count")),
                      F.struct("fetched_at", "response_id"))
    best = (good.groupBy("snapshot_id", "page").agg(winner.alias("w"))
            .select("snapshot_id", "page", "w.response_id", "w.record_count"))
    query = (best.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(log.write_batch).trigger(availableNow=True).start())
    run_to_end(query)
    return log.latest(["snapshot_id", "page"])

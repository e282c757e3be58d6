"""The current-movie table maintained from a stream of loaded listing pages.

Each micro-batch of pages is merged into the stored table.  Merging pages again changes
nothing, so a batch that is replayed after a failure does no harm, and the stream itself
keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.plans.current_movies import CurrentMovies
from marquee.streaming.epochs import run_to_end


def movie_current(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Merge all pages that have arrived since the last run; return the table."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(pages: DataFrame, batch_id: int) -> None:
        CurrentMovies(pages.sparkSession, out).merge(pages)

    run_to_end(reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(merge).trigger(availableNow=True).start())
    return CurrentMovies(spark, out).rows()

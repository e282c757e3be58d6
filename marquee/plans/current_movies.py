"""The table of current movies: one row per movie, upserted as pages are loaded.

The table is bucketed by movie.  A merge shuffles only what the new pages say and
lays it beside the stored buckets; the history of pages is not read again.

To count the snapshots that list a movie, each pair of the two is stored once, in a
folder named for the merge that first saw it.  A merge ignores pairs of its own and
later numbers, so one that was stopped is simply run again.  Pages that were merged
before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.nested import flatten_records
from marquee.plans.movies import CURRENT_FIELDS, appearances, latest_order
from marquee.plans.sink import TableStore
from marquee.sources.files import stored

TABLE = "current_movies"
ROW = ("movie string, latest struct<place: struct<loaded_at: timestamp, snapshot_id: bigint, np: bigint, npos: int>, "
       "id: bigint, title: string, popularity: double, vote_average: double, vote_count: bigint, "
       "release_date: string>, first_seen date, last_seen date, snapshots bigint, merge int")


class CurrentMovies:
    """Current movies stored under ``root``, in as many buckets as the session has shuffle partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.listed = f"{self.store.root}/listed"
        self.store.storage.make_folder(self.listed)
        if not self.store.has(TABLE):
            self._publish(spark.createDataFrame([], ROW))

    def _publish(self, rows: DataFrame) -> None:
        self.store.publish(TABLE, rows, bucket_by="movie",
                           buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def rows(self) -> DataFrame:
        """id, latest values, first_seen, last_seen and snapshots of every movie."""
        return self.store.read(TABLE).select("latest.id", *[f"latest.{f}" for f in CURRENT_FIELDS],
                                             "first_seen", "last_seen", "snapshots")

    def _new_listings(self, pages: DataFrame, movie, merge: int) -> DataFrame:
        """Number of snapshots that list each movie for the first time; their pairs are stored."""
        pairs = (flatten_records(pages, ("id",), keep=("snapshot_id",)).where("snapshot_id is not null")
                 .select(movie, "snapshot_id").distinct())
        first, last = pages.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        known = (self.spark.read.schema("movie string, snapshot_id bigint, merge int").parquet(self.listed)
                 .where((F.col("merge") < merge) & F.col("snapshot_id").between(first, last)))
        folder = f"{self.listed}/merge={merge}"
        pairs.join(known, ["movie", "snapshot_id"], "left_anti").write.mode("overwrite").parquet(folder)
        return (self.spark.read.schema("movie string, snapshot_id bigint").parquet(folder)
                .groupBy("movie").agg(F.count("*").alias("added")))

    def merge(self, pages: DataFrame) -> int:
        """Upsert the movies of newly loaded pages; return how many rows that changed."""
        old = self.store.read(TABLE)
        merge = (old.agg(F.max("merge")).first()[0] or 0) + 1
        movie = F.coalesce(F.col("id").cast("string"), F.lit("")).alias("movie")  # records without an id share a row
        value = F.struct(latest_order().alias("place"), "id", *CURRENT_FIELDS)
        seen = (appearances(pages, CURRENT_FIELDS).groupBy(movie)
                .agg(F.max(value).alias("latest"), F.min("run_date").alias("first_seen"),
                     F.max("run_date").alias("last_seen"))
                .join(self._new_listings(pages, movie, merge), "movie", "left"))
        was = old.select("movie", F.struct("latest", "first_seen", "last_seen", "snapshots").alias("was"))
        now = F.struct(F.greatest("latest", "was.latest").alias("latest"),
                       F.least("first_seen", "was.first_seen").alias("first_seen"),
                       F.greatest("last_seen", "was.last_seen").alias("last_seen"),
                       (F.coalesce("was.snapshots", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("snapshots"))
        changed = stored(seen.join(was, "movie", "left").select("movie", "was", now.alias("now"))
                         .where(~F.col("now").eqNullSafe(F.col("was")))
                         .select("movie", "now.*", F.lit(merge).alias("merge")), "changed-movies")
        rows = changed.count()
        if rows:
            self._publish(old.join(changed, "movie", "left_anti").unionByName(changed))
        return rows

"""Distribution estimates over the listing history.

Approximate answers come with stated error bounds; exact percentiles use the
distributed nearest-rank operator.  None of them holds a whole feed or a
whole id space in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.nested import flatten_records
from marquee.operators.sketches import frequent_items, nearest_rank

PERCENTILES = (50, 90, 99)


def approx_distinct_movies_by_genre(pages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct record ids per genre id (HyperLogLog++)."""
    records = flatten_records(pages, ("id", "genre_ids"), keep=())
    pairs = records.select("id", F.explode(F.array_distinct(
        F.filter("genre_ids", lambda g: g.isNotNull()))).alias("genre_id"))
    return (pairs.groupBy("genre_id")
            .agg(F.approx_count_distinct("id", relative_error).alias("movies")))


def approx_frequent_movies(pages: DataFrame, support: float = 0.001) -> DataFrame:
    """Ids listed in at least ``2 * support`` of all records, with undercounts of
    at most ``support * n``; ids below ``support * n`` are never returned."""
    records = flatten_records(pages, ("id",), keep=())
    k = int(round(1 / support))
    items, n = frequent_items(records, "id", k)
    return (items.where(F.col("approx_count") >= F.lit(support * n))
            .select(F.col("item").alias("id"), "approx_count"))


def approx_popularity_quantiles(pages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of popularity per feed, rank error 1/accuracy."""
    records = flatten_records(pages, ("popularity",), keep=("feed",))
    q = F.percentile_approx("popularity", [x / 100 for x in PERCENTILES], accuracy)
    return (records.groupBy("feed")
            .agg(F.count("popularity").alias("n"), q.alias("q"))
            .select("feed", "n", *[F.col("q")[i].alias(name)
                                   for i, name in enumerate(("p50", "p90", "p99"))]))


def popularity_percentiles(pages: DataFrame, partitions: int) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of popularity per feed."""
    records = flatten_records(pages, ("popularity",), keep=("feed",))
    feeds = pages.where(F.size("results.popularity") > 0).select("feed").distinct()
    ranks = nearest_rank(records, ["feed"], "popularity", PERCENTILES, partitions)
    return (feeds.join(ranks, "feed", "left")
            .select("feed", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.col("p0").alias("p50"), F.col("p1").alias("p90"), F.col("p2").alias("p99")))

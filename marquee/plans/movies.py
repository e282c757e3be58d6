"""Per-movie views of the listing history.

A few blockbuster ids appear in most snapshots, so any per-movie step must
tolerate one id holding a large share of all rows:

- ``release_to_listing_lag`` is a plain aggregation (``max_by``/``min``/counts)
  whose partial step runs map-side;
- ``movie_title_history`` needs the appearances of an id in load order.  It
  splits every id's timeline into one bucket per load hour, finds title
  changes inside each (id, hour) bucket, then stitches the buckets with a
  window over hours; no task ever sorts all appearances of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date, utc_hour
from marquee.functions.text import normalised
from marquee.operators.graph import connected_components
from marquee.operators.nested import flatten_records

NOW_PLAYING = "now_playing"
CURRENT_FIELDS = ("title", "popularity", "vote_average", "vote_count", "release_date")


def appearances(pages: DataFrame, fields) -> DataFrame:
    """Records with the snapshot, page, run day and load time of their page row."""
    return flatten_records(pages, ("id", *fields),
                           keep=("snapshot_id", "page", "run_date", "loaded_at"))


def latest_order():
    """Latest appearance wins: greatest loaded_at, then greater snapshot_id,
    then smaller page, then smaller position."""
    return F.struct(F.col("loaded_at"), F.col("snapshot_id"), (-F.col("page")).alias("np"),
                    (-F.col("pos")).alias("npos"))


def movie_title_history(pages: DataFrame) -> DataFrame:
    """One row per run of an unchanged title of every movie, in load order."""
    apps = appearances(pages, ("title",)).withColumn("hour", utc_hour("loaded_at"))
    order = ["loaded_at", "snapshot_id", "page", "pos"]
    in_bucket = Window.partitionBy("id", "hour").orderBy(*order)
    marked = (apps.withColumn("prev_title", F.lag("title").over(in_bucket))
              .withColumn("row", F.row_number().over(in_bucket))
              .withColumn("local_change",
                          ((F.col("row") > 1) & ~F.col("title").eqNullSafe(F.col("prev_title")))
                          .cast("int"))
              .withColumn("local_versions", F.sum("local_change").over(
                  in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    buckets = (marked.groupBy("id", "hour")
               .agg(F.min_by("title", F.struct(*order)).alias("first_title"),
                    F.max_by("title", F.struct(*order)).alias("last_title"),
                    F.sum("local_change").alias("changes")))
    by_hour = Window.partitionBy("id").orderBy("hour")
    stitched = (buckets
                .withColumn("prev_last", F.lag("last_title").over(by_hour))
                .withColumn("is_first", F.row_number().over(by_hour) == 1)
                .withColumn("opens", (F.col("is_first")
                                      | ~F.col("first_title").eqNullSafe(F.col("prev_last"))).cast("int"))
                .withColumn("versions_before", F.coalesce(F.sum(F.col("opens") + F.col("changes")).over(
                    by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .select("id", "hour", "opens", "versions_before"))
    numbered = (marked.join(stitched, ["id", "hour"])
                .withColumn("version", F.col("versions_before") + F.col("opens")
                            + F.col("local_versions")))
    versions = (numbered.groupBy("id", "version")
                .agg(F.max("title").alias("title"), F.min("loaded_at").alias("valid_from"),
                     F.count(F.lit(1)).alias("appearances")))
    per_id = Window.partitionBy("id").orderBy("version")
    return versions.select("id", "title", "valid_from",
                           F.lead("valid_from").over(per_id).alias("valid_to"), "appearances")


def title_conflicts(pages: DataFrame) -> DataFrame:
    """Movies listed under two or more exact titles, with cosmetic-variant counts."""
    titles = (flatten_records(pages, ("id", "title"), keep=())
              .where(F.col("title").isNotNull())
              .select("id", "title").distinct())
    per_id = (titles.groupBy("id")
              .agg(F.count(F.lit(1)).alias("exact_titles"),
                   F.array_sort(F.collect_list("title")).alias("titles"))
              .where(F.col("exact_titles") >= 2))
    forms = (titles.join(per_id.select("id"), "id", "left_semi")
             .select("id", normalised("title").alias("form"))
             .groupBy("id").agg(F.count_distinct("form").alias("normalised_titles")))
    return per_id.join(forms, "id").select("id", "exact_titles", "normalised_titles", "titles")


def release_to_listing_lag(pages: DataFrame) -> DataFrame:
    """Days from a movie's most common valid release date to its first
    now_playing listing (negative when listed before release)."""
    apps = flatten_records(pages, ("id", "release_date"), keep=("feed", "run_date"))
    dated = (apps.select("id", strict_date("release_date").alias("d")).where(F.col("d").isNotNull())
             .groupBy("id", "d").agg(F.count(F.lit(1)).alias("n")))
    release = (dated.groupBy("id")
               .agg(F.max_by("d", F.struct("n", (-F.unix_date("d")).alias("earlier")))
                    .alias("release_date")))
    first_listed = (apps.where(F.col("feed") == NOW_PLAYING).where(F.col("id").isNotNull())
                    .groupBy("id").agg(F.min("run_date").alias("first_listed")))
    return (release.join(first_listed, "id")
            .select("id", "release_date", "first_listed",
                    F.datediff("first_listed", "release_date").alias("lag_days")))


def title_links(pages: DataFrame) -> DataFrame:
    """Distinct (id, key) pairs: a key is a release year with a normalised title
    or a normalised original title.  NULL or empty texts and invalid dates
    never make a key.  Texts are normalised once per distinct value."""
    apps = flatten_records(pages, ("id", "title", "original_title", "release_date"), keep=())
    dated = apps.select("id", F.year(strict_date("release_date")).alias("year"),
                        "title", "original_title").where(
        F.col("year").isNotNull() & F.col("id").isNotNull())
    texts = dated.select("id", "year", F.lit("t").alias("kind"), F.col("title").alias("text")).unionByName(
        dated.select("id", "year", F.lit("o").alias("kind"), F.col("original_title").alias("text")))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    forms = (texts.select("text").distinct()
             .withColumn("form", normalised("text")))
    keyed = texts.join(forms, "text").where(F.col("form") != "")
    return keyed.select("id", F.concat_ws("\u0001", "kind", F.col("year").cast("string"), "form")
                        .alias("key")).distinct()


def title_clusters(pages: DataFrame) -> DataFrame:
    """Ids linked transitively through shared (year, normalised title) or
    (year, normalised original title); clusters of two or more ids."""
    components = connected_components(title_links(pages))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes.where(F.col("size") >= 2), "component")
            .select("id", F.col("component").alias("cluster_id"), "size"))

"""Reports over the whole listing history, uncut.

All of them start from ``flatten_records`` with only the record fields they
read, so the Parquet scan prunes the nested columns it does not need.  Every
aggregation is a ``groupBy`` whose partial (map-side) step collapses repeated
keys before the shuffle; lookups from one envelope are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import release_month, strict_date
from marquee.functions.rounding import mean_half_away
from marquee.operators.joins import join_null_safe
from marquee.operators.lookup import label_inner, label_left
from marquee.operators.nested import RECORD_FIELDS, flatten_lookup, flatten_records, flatten_tags
from marquee.operators.ranking import DEFAULT_CUT, popularity_cut, top_k_per_group, vote_order

NOW_PLAYING = "now_playing"


# --- Unnesting ----------------------------------------------------------------

def all_records(pages: DataFrame) -> DataFrame:
    """Every record of every page with its snapshot, feed, page and position."""
    return flatten_records(pages, RECORD_FIELDS, keep=("snapshot_id", "feed", "page"))


def record_tags(pages: DataFrame) -> DataFrame:
    """One row per record and element of its genre ids, with both positions."""
    records = flatten_records(pages, ("id", "genre_ids"), keep=("snapshot_id", "page"))
    return flatten_tags(records, keep=("snapshot_id", "page", "pos", "id"))


def lookup_entries(genre_lists: DataFrame) -> DataFrame:
    """One row per entry of every genre lookup envelope."""
    return flatten_lookup(genre_lists)


# --- Ranking ------------------------------------------------------------------

def topk_popular(pages: DataFrame, k: int = DEFAULT_CUT) -> DataFrame:
    """The k most popular records of every snapshot, any feed."""
    records = flatten_records(pages, ("id", "popularity"), keep=("snapshot_id", "page"))
    return popularity_cut(records, k).select("snapshot_id", "rank", "page", "pos", "id", "popularity")


def top_voted_per_snapshot(pages: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-voted records of every snapshot, uncut."""
    records = flatten_records(pages, ("id", "title", "vote_average"), keep=("snapshot_id", "page"))
    order = vote_order(F.col("page").asc(), F.col("pos").asc())
    best = top_k_per_group(records, ["snapshot_id"], order, n)
    return best.select("snapshot_id", "rank", "page", "pos", "id", "title", "vote_average")


# --- Genre lookups over the history -------------------------------------------

def lookup_names_inner(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every record and genre id pair that has a lookup entry, with its name."""
    return (label_inner(record_tags(pages), lookup)
            .select("snapshot_id", "page", "pos", "id", "genre_id", "name"))


def orphan_genre_ids(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Genre ids used by records but missing from the lookup."""
    tags = record_tags(pages).where(F.col("genre_id").isNotNull())
    orphans = tags.join(F.broadcast(lookup.select("genre_id")), "genre_id", "left_anti")
    return (orphans.groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("movies")))


def genre_vote_means(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean vote and joined pairs per feed and genre name, uncut."""
    records = flatten_records(pages, ("vote_average", "genre_ids"), keep=("feed",))
    pairs = flatten_tags(records, keep=("feed", "vote_average"))
    return (label_inner(pairs, lookup)
            .groupBy("feed", F.col("name").alias("genre_name"))
            .agg(mean_half_away("vote_average").alias("average_vote"),
                 F.count(F.lit(1)).alias("pairs")))


def genre_record_counts(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records per feed and genre id, labelled by name; orphan ids kept."""
    records = flatten_records(pages, ("genre_ids",), keep=("feed",))
    counts = (flatten_tags(records, keep=("feed",)).groupBy("feed", "genre_id")
              .agg(F.count(F.lit(1)).alias("movie_count")))
    return label_left(counts, lookup).select("feed", "genre_id", "name", "movie_count")


def genre_vote_trend(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Weekly (ISO week starting Monday) mean vote per genre name in now_playing."""
    records = flatten_records(pages.where(F.col("feed") == NOW_PLAYING),
                              ("vote_average", "genre_ids"), keep=("run_date",))
    pairs = flatten_tags(records, keep=("run_date", "vote_average"))
    week = F.to_date(F.date_trunc("week", F.col("run_date"))).alias("week_start")
    return (label_inner(pairs, lookup)
            .groupBy(F.col("name").alias("genre_name"), week)
            .agg(mean_half_away("vote_average").alias("average_vote"),
                 F.count(F.lit(1)).alias("pairs")))


def sort_genres_by_count(pages: DataFrame) -> DataFrame:
    """Genre ids ranked by how many now_playing records carry them.

    The ranking window runs over the aggregated counts, one row per genre id,
    so its single partition holds the genre vocabulary, not the records.
    """
    records = flatten_records(pages.where(F.col("feed") == NOW_PLAYING), ("genre_ids",), keep=())
    counts = (flatten_tags(records, keep=()).groupBy("genre_id")
              .agg(F.count(F.lit(1)).alias("movie_count")))
    w = Window.orderBy(F.col("movie_count").desc(), F.col("genre_id").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w))
            .orderBy("rank").select("genre_id", "movie_count", "rank"))


def top_movies_per_genre(pages: DataFrame, n: int = 10) -> DataFrame:
    """The n movies listed most often in now_playing for each genre id."""
    records = flatten_records(pages.where(F.col("feed") == NOW_PLAYING), ("id", "genre_ids"), keep=())
    per_record = records.select("id", F.explode(F.array_distinct(
        F.filter("genre_ids", lambda g: g.isNotNull()))).alias("genre_id"))
    appearances = per_record.groupBy("genre_id", "id").agg(F.count(F.lit(1)).alias("appearances"))
    best = top_k_per_group(appearances, ["genre_id"],
                           [F.col("appearances").desc(), F.col("id").asc_nulls_last()], n)
    return best.select("genre_id", "rank", "id", "appearances")


def genre_pairs(pages: DataFrame) -> DataFrame:
    """Records holding each unordered pair of two different genre ids.

    Pairs are formed inside one record's own (small) genre list, never across
    records, then counted with a map-side partial aggregation.
    """
    records = flatten_records(pages, ("genre_ids",), keep=())
    ids = F.array_sort(F.array_distinct(F.filter("genre_ids", lambda g: g.isNotNull())))
    with_ids = records.select(ids.alias("g")).where(F.size("g") >= 2)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("g") - 1),
        lambda i: F.transform(F.slice("g", i + 1, F.size("g")),
                              lambda b: F.struct(F.element_at("g", i).alias("genre_a"),
                                                 b.alias("genre_b")))))
    return (with_ids.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("records")))


def latest_avg_votes_by_genres(pages: DataFrame, lookup: DataFrame, k: int = DEFAULT_CUT) -> DataFrame:
    """Mean vote per genre name over the newest now_playing snapshot of every
    dataset and region, cut to its k most popular records."""
    now_playing = pages.where(F.col("feed") == NOW_PLAYING)
    snapshots = (now_playing.groupBy("dataset", "region", "snapshot_id")
                 .agg(F.max("run_date").alias("run_date"), F.max("loaded_at").alias("loaded_at")))
    newest = (snapshots.groupBy("dataset", "region")
              .agg(F.max_by("snapshot_id", F.struct("run_date", "loaded_at", "snapshot_id"))
                   .alias("snapshot_id")))
    chosen = now_playing.join(newest.select("snapshot_id"), "snapshot_id", "left_semi")
    records = flatten_records(chosen, ("popularity", "vote_average", "genre_ids"),
                              keep=("dataset", "region", "snapshot_id", "page"))
    cut = popularity_cut(records, k)
    pairs = flatten_tags(cut, keep=("dataset", "region", "snapshot_id", "vote_average"))
    return (label_inner(pairs, lookup)
            .groupBy("dataset", "region", F.col("name").alias("genre_name"))
            .agg(F.max("snapshot_id").alias("snapshot_id"),
                 mean_half_away("vote_average").alias("average_vote"))
            .select("dataset", "region", "genre_name", "snapshot_id", "average_vote"))


# --- Distributions and profiles -----------------------------------------------

def release_month_counts(pages: DataFrame) -> DataFrame:
    """Records per feed and release month; invalid dates form a NULL group."""
    records = flatten_records(pages, ("release_date",), keep=("feed",))
    return (records.groupBy("feed", release_month("release_date").alias("release_month"))
            .agg(F.count(F.lit(1)).alias("movie_count")))


def vote_histogram(pages: DataFrame) -> DataFrame:
    """Records per feed in half-point vote buckets; NULL votes form a NULL bucket."""
    records = flatten_records(pages, ("vote_average",), keep=("feed",))
    bucket = (F.floor(F.col("vote_average") * 2) / 2).cast("double").alias("bucket")
    return records.groupBy("feed", bucket).agg(F.count(F.lit(1)).alias("records"))


def region_language_mix(pages: DataFrame) -> DataFrame:
    """now_playing records and distinct movies per market and original language."""
    records = flatten_records(pages.where(F.col("feed") == NOW_PLAYING),
                              ("id", "original_language"), keep=("region",))
    return (records.groupBy("region", "original_language")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("movies")))


def snapshot_summary(pages: DataFrame) -> DataFrame:
    """Pages, records, distinct movies, mean vote and top popularity per snapshot.

    What describes the snapshot comes from its page rows, so that no text
    travels with the records.
    """
    described = (pages.groupBy("snapshot_id")
                 .agg(*[F.max(c).alias(c) for c in ("dataset", "run_date", "feed", "region")],
                      F.count("*").alias("page_rows")))
    records = flatten_records(pages, ("id", "vote_average", "popularity"), keep=("snapshot_id",))
    measured = (records.groupBy("snapshot_id")
                .agg(F.count("*").alias("records"), F.count_distinct("id").alias("movies"),
                     F.avg("vote_average").alias("mean_vote"),
                     F.max("popularity").alias("max_popularity")))
    return (join_null_safe(described, measured, ["snapshot_id"], "left")
            .fillna(0, ["records", "movies"]))


def field_null_profile(pages: DataFrame) -> DataFrame:
    """Missing, empty and malformed record fields per feed."""
    records = flatten_records(pages, ("popularity", "vote_average", "release_date", "genre_ids",
                                      "overview"), keep=("feed",))
    rd = F.col("release_date")
    invalid_date = rd.isNotNull() & (rd != "") & strict_date(rd).isNull()
    return records.groupBy("feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("popularity").isNull()).alias("null_popularity"),
        F.count_if(F.col("popularity") < 0).alias("negative_popularity"),
        F.count_if(F.col("vote_average").isNull()).alias("null_vote_average"),
        F.count_if(rd.isNull()).alias("null_release_date"),
        F.count_if(rd == "").alias("empty_release_date"),
        F.count_if(invalid_date).alias("invalid_release_date"),
        F.count_if(F.col("genre_ids").isNull()).alias("null_genre_ids"),
        F.count_if(F.size("genre_ids") == 0).alias("empty_genre_ids"),
        F.count_if(F.col("overview").isNull()).alias("null_overview"),
        F.count_if(F.col("overview") == "").alias("empty_overview"))


def parse_release_dates(pages: DataFrame) -> DataFrame:
    """Every distinct raw release-date text with its strict date and month label."""
    raw = flatten_records(pages, ("release_date",), keep=()).select(
        F.col("release_date").alias("raw")).distinct()
    return raw.select("raw", strict_date("raw").alias("release_date"),
                      release_month("raw").alias("release_month"))


def repeated_records_across_pages(pages: DataFrame) -> DataFrame:
    """Movies served at two or more distinct positions of the same snapshot.

    Positions are deduplicated first (a repeated page row holds the same
    positions), with a map-side partial aggregation, then grouped per movie.
    """
    records = flatten_records(pages, ("id",), keep=("snapshot_id", "page"))
    positions = records.select("snapshot_id", "id", "page", "pos").distinct()
    return (positions.groupBy("snapshot_id", "id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.array_sort(F.collect_set("page")).alias("pages"))
            .where(F.col("occurrences") >= 2))

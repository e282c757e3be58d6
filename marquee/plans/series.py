"""Run-over-run tracking of listing series.

A series is one listing as a deployment fetches it every day: (dataset, feed,
region), where a NULL region (no market sent) is a value of its own.  Series
keys are joined with null-safe equality throughout.

The previous run of a series is found on the small table of distinct
(series, run_date) pairs; run-to-run comparisons are equi-joins on
(series, run_date, id).  Windows run over run dates of one series, over the
dates one id is present, or over the pages of one snapshot, never over all
records of a series or snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_null_safe
from marquee.operators.nested import flatten_records
from marquee.operators.ordering import rank_by_first_occurrence

SERIES = ("dataset", "feed", "region")
MARKET = ("dataset", "region")
NOW_PLAYING = "now_playing"


def previous_runs(runs: DataFrame, series: Sequence[str]) -> DataFrame:
    """For each distinct (series, run_date), the series' greatest earlier run_date."""
    w = Window.partitionBy(*series).orderBy("run_date")
    return (runs.select(*series, "run_date").distinct()
            .withColumn("prev_run_date", F.lag("run_date").over(w)))


def counted_snapshots(pages: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """The snapshot that counts for each series and run_date: the latest
    loaded (on any of its rows), ties by greater snapshot_id."""
    fetches = (pages.groupBy(*series, "run_date", "snapshot_id")
               .agg(F.max("loaded_at").alias("loaded_at")))
    return (fetches.groupBy(*series, "run_date")
            .agg(F.max_by("snapshot_id", F.struct("loaded_at", "snapshot_id")).alias("snapshot_id")))


def daily_rank_changes(pages: DataFrame) -> DataFrame:
    """Each movie's list position on a run and on the series' previous run.

    The rank of an id is its place among the distinct ids of the counted
    snapshot, ordered by first (page, position).
    """
    chosen = counted_snapshots(pages)
    records = flatten_records(pages.join(chosen.select("snapshot_id"), "snapshot_id", "left_semi"),
                              ("id",), keep=("snapshot_id", "page"))
    ranked = rank_by_first_occurrence(records)
    ranks = ranked.join(chosen, "snapshot_id").select(*SERIES, "run_date", "id", "rank")
    current = join_null_safe(ranks, previous_runs(chosen, SERIES), [*SERIES, "run_date"],
                             null_safe=["region"])
    earlier = ranks.select(*SERIES, F.col("run_date").alias("prev_run_date"), "id",
                           F.col("rank").alias("prev_rank"))
    joined = join_null_safe(current, earlier, [*SERIES, "prev_run_date", "id"], "left",
                            null_safe=["region"])
    return joined.select(*SERIES, "run_date", "id", F.col("rank").cast("int").alias("rank"),
                         F.col("prev_rank").cast("int").alias("prev_rank"),
                         (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"))


def present_ids(pages: DataFrame, series: Sequence[str]) -> DataFrame:
    """Distinct (series, run_date, id) of the records of ``pages``."""
    records = flatten_records(pages, ("id",), keep=(*series, "run_date"))
    return records.where(F.col("id").isNotNull()).select(*series, "run_date", "id").distinct()


def new_entries_per_run(pages: DataFrame) -> DataFrame:
    """Movies of each series run, and those entering and leaving since the
    previous run of the series (NULL on a series' first run)."""
    runs = previous_runs(pages, SERIES)
    ids = present_ids(pages, SERIES)
    nxt = runs.where(F.col("prev_run_date").isNotNull()).select(
        *SERIES, F.col("prev_run_date").alias("run_date"), F.col("run_date").alias("next_run_date"))
    carried = (join_null_safe(ids, nxt, [*SERIES, "run_date"], null_safe=["region"])
               .select(*SERIES, F.col("next_run_date").alias("run_date"), "id",
                       F.lit(True).alias("before")))
    now = ids.withColumn("now", F.lit(True))
    both = join_null_safe(now, carried, [*SERIES, "run_date", "id"], "full", null_safe=["region"])
    counts = (both.groupBy(*SERIES, "run_date")
              .agg(F.count_if(F.col("now")).alias("movies"),
                   F.count_if(F.col("now") & F.col("before").isNull()).alias("new_movies"),
                   F.count_if(F.col("before") & F.col("now").isNull()).alias("dropped_movies")))
    result = join_null_safe(runs, counts, [*SERIES, "run_date"], "left", null_safe=["region"])
    first_run = F.col("prev_run_date").isNull()
    return result.select(
        *SERIES, "run_date", F.coalesce("movies", F.lit(0)).alias("movies"),
        F.when(~first_run, F.coalesce("new_movies", F.lit(0))).alias("new_movies"),
        F.when(~first_run, F.coalesce("dropped_movies", F.lit(0))).alias("dropped_movies"))


def now_playing_streaks(pages: DataFrame) -> DataFrame:
    """Maximal runs of consecutive series run dates on which an id is listed.

    Run dates are numbered within each (dataset, region) series; an id's
    streaks are the gaps-and-islands of those numbers (number minus the id's
    own row number is constant along a streak).
    """
    now_playing = pages.where(F.col("feed") == NOW_PLAYING)
    dates = now_playing.select(*MARKET, "run_date").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy(*MARKET).orderBy("run_date")))
    ids = present_ids(now_playing, MARKET)
    numbered = join_null_safe(ids, dates, [*MARKET, "run_date"], null_safe=["region"])
    per_id = Window.partitionBy(*MARKET, "id").orderBy("n")
    islands = numbered.withColumn("island", F.col("n") - F.row_number().over(per_id))
    return (islands.groupBy(*MARKET, "id", "island")
            .agg(F.min("run_date").alias("start_date"), F.max("run_date").alias("end_date"),
                 F.count(F.lit(1)).alias("runs"))
            .select(*MARKET, "id", "start_date", "end_date", "runs"))


def feed_overlap(pages: DataFrame) -> DataFrame:
    """Shared movies of the popular and top_rated listings of one day and market."""
    both_feeds = pages.where(F.col("feed").isin("popular", "top_rated"))
    keys = ("dataset", "region", "run_date")
    combos = both_feeds.select(*keys).distinct()
    records = flatten_records(both_feeds, ("id",), keep=(*keys, "feed")).where(F.col("id").isNotNull())
    per_id = (records.groupBy(*keys, "id")
              .agg(F.max((F.col("feed") == "popular").cast("int")).alias("p"),
                   F.max((F.col("feed") == "top_rated").cast("int")).alias("r")))
    sets = (per_id.groupBy(*keys)
            .agg(F.sum("p").alias("n_popular"), F.sum("r").alias("n_top_rated"),
                 F.count_if((F.col("p") == 1) & (F.col("r") == 1)).alias("n_both"),
                 F.count(F.lit(1)).alias("n_union")))
    result = join_null_safe(combos, sets, list(keys), "left", null_safe=["region"])
    union = F.coalesce("n_union", F.lit(0))
    return result.select(
        *keys, F.coalesce("n_popular", F.lit(0)).cast("bigint").alias("n_popular"),
        F.coalesce("n_top_rated", F.lit(0)).cast("bigint").alias("n_top_rated"),
        F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"),
        F.when(union > 0, F.col("n_both") / union).alias("jaccard"))


def upcoming_to_now_playing(pages: DataFrame) -> DataFrame:
    """Days from a movie's first upcoming listing to its first now_playing
    listing on or after that day, in the same dataset and market."""
    upcoming = (present_ids(pages.where(F.col("feed") == "upcoming"), MARKET)
                .groupBy(*MARKET, "id").agg(F.min("run_date").alias("first_upcoming")))
    playing = present_ids(pages.where(F.col("feed") == NOW_PLAYING), MARKET)
    joined = join_null_safe(upcoming, playing, [*MARKET, "id"], null_safe=["region"])
    later = joined.where(F.col("run_date") >= F.col("first_upcoming"))
    return (later.groupBy(*MARKET, "id")
            .agg(F.min("first_upcoming").alias("first_upcoming"),
                 F.min("run_date").alias("first_now_playing"))
            .select(*MARKET, "id", "first_upcoming", "first_now_playing",
                    F.datediff("first_now_playing", "first_upcoming").alias("days")))

"""The five curated reports over each now_playing snapshot's popularity cut.

Every report starts from the same step: unnest the records of each
now_playing snapshot with their page and position, and keep the 250 most
popular ones (a missing score counts as 0.0, ties go to arrival order).  The
reports are then small aggregations of that cut:

- ``avg_votes``                     title and vote of every record of the cut;
- ``avg_votes_ordered``             the five best-rated records of each cut;
- ``avg_votes_by_genres``           mean vote per genre name, exact and rounded;
- ``movie_count_by_release_month``  records per release month;
- ``movie_count_by_genre``          records per genre id, labelled with names.

Grouping keys always include ``snapshot_id``, so the shuffles partition by
snapshot and never funnel the whole history into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import release_month, strict_date
from marquee.functions.rounding import mean_half_away
from marquee.operators.lookup import current_lookup, label_inner, label_left
from marquee.operators.nested import flatten_records, flatten_tags
from marquee.operators.ranking import DEFAULT_CUT, popularity_cut, top_k_per_group, vote_order

NOW_PLAYING = "now_playing"

# Record fields the five reports read; the cut carries only these.
CUT_FIELDS = ("title", "vote_average", "release_date", "genre_ids")

# Columns of each report that name a row and give its value.
LABELS_AND_VALUES = {
    "avg_votes": ("title", "vote_average"),
    "avg_votes_ordered": ("movie_title", "vote_average"),
    "avg_votes_by_genres": ("genre_name", "average_vote"),
    "movie_count_by_release_month": ("release_month", "movie_count"),
    "movie_count_by_genre": ("name", "movie_count"),
}


def report_rows(reports: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """The rows of all five reports in one form: ``keys``, report, label and value."""
    rows = None
    for name, (label, value) in LABELS_AND_VALUES.items():
        part = reports[name].select(*keys, F.lit(name).alias("report"), F.col(label).alias("label"),
                                    F.col(value).cast("double").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def now_playing_cut(pages: DataFrame, k: int = DEFAULT_CUT,
                    fields: Sequence[str] = CUT_FIELDS) -> DataFrame:
    """Records of each now_playing snapshot's top-k popularity cut.

    Columns: snapshot_id, page, pos, rank, popularity and ``fields``.
    """
    wanted = ["popularity", *[f for f in fields if f != "popularity"]]
    records = flatten_records(pages.where(F.col("feed") == NOW_PLAYING), wanted,
                              keep=("snapshot_id", "page"))
    return popularity_cut(records, k)


def avg_votes(cut: DataFrame) -> DataFrame:
    """One row per record of the cut: title and vote exactly as stored."""
    return cut.select("snapshot_id", "title", "vote_average")


def avg_votes_ordered(cut: DataFrame, n: int = 5) -> DataFrame:
    """The n best-rated records of each cut.

    Order: vote descending with NULL last, title by code point with NULL last,
    then release date ascending with NULL last.
    """
    dated = cut.select("snapshot_id", "title", "vote_average",
                       strict_date("release_date").alias("release_date"))
    best = top_k_per_group(dated, ["snapshot_id"],
                           vote_order(F.col("release_date").asc_nulls_last()), n, "_rank")
    return best.select("snapshot_id", F.col("title").alias("movie_title"), "release_date",
                       F.col("vote_average").cast("double").alias("vote_average"))


def genre_pairs_of_cut(cut: DataFrame) -> DataFrame:
    """One row per record of the cut and element of its genre ids."""
    return flatten_tags(cut, keep=("snapshot_id", "vote_average"))


def avg_votes_by_genres(cut: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean vote per snapshot and genre name; ids sharing a name merge."""
    labelled = label_inner(genre_pairs_of_cut(cut), lookup)
    return (labelled.groupBy("snapshot_id", F.col("name").alias("genre_name"))
            .agg(mean_half_away("vote_average").alias("average_vote")))


def movie_count_by_release_month(cut: DataFrame) -> DataFrame:
    """Records of each cut per release month; invalid dates form a NULL group."""
    return (cut.groupBy("snapshot_id", release_month("release_date").alias("release_month"))
            .agg(F.count(F.lit(1)).alias("movie_count")))


def movie_count_by_genre(cut: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records per snapshot and genre id, then labelled; unknown ids keep NULL."""
    counts = (genre_pairs_of_cut(cut).groupBy("snapshot_id", "genre_id")
              .agg(F.count(F.lit(1)).alias("movie_count")))
    return label_left(counts, lookup).select("snapshot_id", "name", "movie_count")


def curated_reports(cut: DataFrame, genre_lists: DataFrame) -> dict[str, DataFrame]:
    """All five reports over one cut, in publication order."""
    lookup = current_lookup(genre_lists)
    return {
        "avg_votes": avg_votes(cut),
        "avg_votes_ordered": avg_votes_ordered(cut),
        "avg_votes_by_genres": avg_votes_by_genres(cut, lookup),
        "movie_count_by_release_month": movie_count_by_release_month(cut),
        "movie_count_by_genre": movie_count_by_genre(cut, lookup),
    }

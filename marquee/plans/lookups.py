"""Genre lookup history: names per language and how they change.

Lookup envelopes are few and small (one per fetch and language), but the code
does not rely on it: entries are unnested and grouped per (list, id), and
successive lists of a language are paired through a window over lists only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.nested import flatten_lookup, flatten_records


def _name_sets(genre_lists: DataFrame) -> DataFrame:
    """Per (list, id): the set of names, a NULL name being a member, ascending
    by code point with NULL last."""
    entries = flatten_lookup(genre_lists.where(F.col("genres").isNotNull()))
    return (entries.groupBy("list_id", "language", "genre_id")
            .agg(F.array_sort(F.transform(F.collect_set(F.struct("name")), lambda s: s["name"]))
                 .alias("names")))


def genre_name_changes(genre_lists: DataFrame) -> DataFrame:
    """Ids whose set of names differs from the previous fetch of the language."""
    lists = genre_lists.where(F.col("genres").isNotNull()).select("list_id", "language", "fetched_at")
    w = Window.partitionBy("language").orderBy("fetched_at", "list_id")
    pairs = (lists.withColumn("prev_list_id", F.lag("list_id").over(w))
             .where(F.col("prev_list_id").isNotNull()))
    sets = _name_sets(genre_lists)
    new = pairs.join(sets.select("list_id", "genre_id", F.col("names").alias("new_names")), "list_id")
    old = pairs.join(sets.select(F.col("list_id").alias("prev_list_id"), "genre_id",
                                 F.col("names").alias("old_names")), "prev_list_id")
    keys = ["list_id", "prev_list_id", "language", "fetched_at", "genre_id"]
    both = new.select(*keys, "new_names").join(old.select(*keys, "old_names"), keys, "full")
    empty = F.array().cast("array<string>")
    old_names = F.coalesce("old_names", empty)
    new_names = F.coalesce("new_names", empty)
    changed = ~F.to_json(old_names).eqNullSafe(F.to_json(new_names))
    return (both.where(changed)
            .select("language", "genre_id", F.col("fetched_at").alias("changed_at"),
                    old_names.alias("old_names"), new_names.alias("new_names")))


def genre_names_by_language(genre_lists: DataFrame) -> DataFrame:
    """Current names of every genre id in every language fetched."""
    latest = (genre_lists.where(F.col("genres").isNotNull())
              .groupBy("language")
              .agg(F.max_by(F.struct("list_id", "genres"), F.struct("fetched_at", "list_id"))
                   .alias("l"))
              .select("language", "l.list_id", "l.genres"))
    entries = flatten_lookup(latest, keep=("language", "list_id"))
    return (entries.groupBy("language", "genre_id")
            .agg(F.max("list_id").alias("list_id"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .select("language", "genre_id", "list_id", "names"))


def lookup_periods(genre_lists: DataFrame) -> DataFrame:
    """Each non-NULL lookup with the time from which it holds and the time at which a later
    one of its language takes over (NULL: it still holds)."""
    newest = (genre_lists.where(F.col("genres").isNotNull()).groupBy("language", "fetched_at")
              .agg(F.max_by(F.struct("list_id", "genres"), "list_id").alias("lookup")))
    following = F.lead("fetched_at").over(Window.partitionBy("language").orderBy("fetched_at"))
    return newest.select("language", F.col("fetched_at").alias("valid_from"), following.alias("valid_to"), "lookup.*")


def labelled_listings(pages: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Every listing record with the genre names that were valid in its language when it was loaded.

    Names follow the record's genre ids, with all entries of an id in lookup order, and
    NULL for an id without one.  Pages loaded twice count once.  The few lookups of a
    language meet its many records: a join that Spark broadcasts if they are small, and
    whose larger side it splits if not.
    """
    records = (flatten_records(pages, ["id", "title", "genre_ids"],
                               keep=("snapshot_id", "page", "language", "loaded_at"))
               .dropDuplicates(["snapshot_id", "page", "pos"]))
    periods = lookup_periods(genre_lists).withColumnRenamed("language", "lookup_language")
    valid = ((F.col("language") == F.col("lookup_language")) & (F.col("loaded_at") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("loaded_at") < F.col("valid_to"))))

    def names(genre: Column) -> Column:
        found = F.transform(F.filter("genres", lambda e: e["id"] == genre), lambda e: e["name"])
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))

    return records.join(periods, valid, "left").select(
        "snapshot_id", "page", F.col("pos").cast("int").alias("pos"), "id", "title", "list_id",
        F.flatten(F.transform("genre_ids", names)).alias("genre_names"))

"""Raw API replies: classification, parsing and credential redaction.

Each reply body is parsed once into a VARIANT (``try_parse_json``); the checks
and the typed extraction both read that value, inside the JVM.  Typed fields
are read one by one with ``try_variant_get`` so that one odd field gives NULL
for that field only instead of losing the whole page.

Reasons for rejecting a reply, first match wins:

``status``    HTTP status other than 200
``no_body``   body NULL or only white space
``bad_json``  body not exactly one complete JSON object
``no_array``  no ``results`` array (list feeds) or ``genres`` array (lookup)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import REPEATED_KEYS, has_array, is_blank, whole_object

GENRES_FEED = "genres"

# Typed fields of one listing record as the API serves them.
RECORD_TYPES = (
    ("id", "bigint"), ("title", "string"), ("original_title", "string"),
    ("original_language", "string"), ("overview", "string"), ("popularity", "double"),
    ("vote_average", "double"), ("vote_count", "bigint"), ("release_date", "string"),
    ("genre_ids", "array<bigint>"), ("adult", "boolean"), ("video", "boolean"),
    ("poster_path", "string"),
)

# The fields the parsed-body view keeps.
BODY_FIELDS = (
    ("id", "bigint"), ("title", "string"), ("popularity", "double"), ("vote_average", "double"),
    ("release_date", "string"), ("genre_ids", "array<bigint>"),
)


def with_reasons(replies: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed body), ``reason`` and ``accepted`` to replies.

    Lets the session parse bodies that repeat a key.
    """
    replies.sparkSession.conf.set(REPEATED_KEYS, "true")
    staged = replies.withColumn("_v", whole_object("body"))
    has_expected = F.when(F.col("feed") == GENRES_FEED, has_array(F.col("_v"), "genres")) \
        .otherwise(has_array(F.col("_v"), "results"))
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(is_blank("body"), F.lit("no_body"))
              .when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(~has_expected, F.lit("no_array")))
    return staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def classify(replies: DataFrame) -> DataFrame:
    """One row per reply: response_id, snapshot_id, page, accepted, reason."""
    return with_reasons(replies).select("response_id", "snapshot_id", "page", "accepted", "reason")


def quarantine_rows(replies: DataFrame) -> DataFrame:
    """Rejected replies with their reason; request paths and bodies are left out."""
    return (with_reasons(replies).where(~F.col("accepted"))
            .select("response_id", "snapshot_id", "page", "status", "reason"))


def accepted(replies: DataFrame) -> DataFrame:
    """Accepted replies with their parsed body in ``_v``."""
    return with_reasons(replies).where(F.col("accepted")).drop("reason", "accepted")


def accepted_list_replies(replies: DataFrame) -> DataFrame:
    return accepted(replies.where(F.col("feed") != GENRES_FEED))


def accepted_genre_replies(replies: DataFrame) -> DataFrame:
    return accepted(replies.where(F.col("feed") == GENRES_FEED))


def typed_record(element: Column, fields=RECORD_TYPES) -> Column:
    """A VARIANT record as a struct of typed fields (absent or odd -> NULL)."""
    return F.struct(*[F.try_variant_get(element, f"$.{name}", dtype).alias(name)
                      for name, dtype in fields])


def body_field(name: str, dtype: str) -> Column:
    return F.try_variant_get(F.col("_v"), f"$.{name}", dtype)


def body_records(variant: Column) -> Column:
    """The ``results`` array of a parsed body as an array of VARIANT records."""
    return F.try_variant_get(variant, "$.results", "array<variant>")


def parse_bodies(replies: DataFrame, fields=RECORD_TYPES) -> DataFrame:
    """One row per record of every accepted list reply, typed."""
    good = accepted_list_replies(replies)
    exploded = good.select("response_id", F.posexplode(body_records(F.col("_v"))).alias("pos", "e"))
    return exploded.select("response_id", "pos", typed_record(F.col("e"), fields).alias("r")) \
        .select("response_id", "pos", "r.*")


def parse_genre_replies(replies: DataFrame) -> DataFrame:
    """One row per lookup entry of every accepted genres reply."""
    good = accepted_genre_replies(replies)
    entries = good.select("response_id", "dataset", "run_date", "language",
                          F.posexplode(F.try_variant_get(F.col("_v"), "$.genres", "array<variant>"))
                          .alias("pos", "e"))
    return entries.select("response_id", "dataset", "run_date", "language", "pos",
                          F.try_variant_get("e", "$.id", "bigint").alias("genre_id"),
                          F.try_variant_get("e", "$.name", "string").alias("name"))


def redact_path(path) -> Column:
    """Remove every ``api_key`` query parameter (name, '=' and value) with one
    adjoining '&'; drop '?' when no parameter remains."""
    p = F.col(path) if isinstance(path, str) else path
    base = F.substring_index(p, "?", 1)
    has_query = F.instr(p, "?") > 0
    query = F.substring(p, F.instr(p, "?") + 1, F.lit(1 << 30))
    params = F.filter(F.split(query, "&"),
                      lambda kv: F.substring_index(kv, "=", 1) != F.lit("api_key"))
    kept = F.array_join(params, "&")
    return (F.when(~has_query, p)
            .when(F.size(params) == 0, base)
            .otherwise(F.concat(base, F.lit("?"), kept)))


def redact_request_paths(replies: DataFrame) -> DataFrame:
    return replies.select("response_id", redact_path("request_path").alias("request_path"))


def infer_body_schema(replies: DataFrame) -> DataFrame:
    """The merged schema of all accepted bodies, per feed and over all feeds
    (the row with a NULL feed), as the loader would infer it before loading."""
    return (accepted(replies).rollup("feed")
            .agg(F.count(F.lit(1)).alias("bodies"), F.schema_of_variant_agg("_v").alias("schema")))

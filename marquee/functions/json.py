"""JSON checks on raw reply bodies, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session setting under which an object that repeats a key is parsed, with the last value kept.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(body) -> Column:
    """True when the body is NULL or only white space."""
    b = _col(body)
    return b.isNull() | ~b.rlike(r"\S")


def whole_object(body) -> Column:
    """The body as a VARIANT, NULL unless it is exactly one complete JSON object.

    Spark's parsers stop after the first JSON value and ignore what follows.
    The body is therefore parsed as the first of two list items, the second
    being its own hash: text behind the object moves or hides the hash.
    """
    b = _col(body)
    mark = F.xxhash64(b)
    pair = F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), mark.cast("string"), F.lit("]")))

    def first(v: Column) -> Column:
        whole = b.rlike(r"^\s*\{") & (F.try_variant_get(v, "$[1]", "bigint") == mark)
        return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))

    return F.transform(F.array(pair), first)[0]  # parses the body once


def has_array(variant: Column, field: str) -> Column:
    """True when the parsed object has ``field`` holding an array (never NULL)."""
    return F.try_variant_get(variant, f"$.{field}", "array<variant>").isNotNull()

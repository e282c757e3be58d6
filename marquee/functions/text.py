"""Title normalisation.

Two titles are cosmetic variants when they agree after Unicode NFC
normalisation, trimming, collapsing inner white space and Unicode case
folding.  Spark has no NFC or full case-folding function, so this one step
runs as an Arrow-batched pandas UDF.  Callers apply it to distinct titles
only, so each text is normalised once however often it is listed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_text(text: str | None) -> str | None:
    """NFC, trimmed, inner white-space runs made one space, case-folded."""
    if text is None:
        return None
    nfc = unicodedata.normalize("NFC", text)
    return " ".join(nfc.split()).casefold()


def _normaliser():
    """A pandas UDF whose body only uses the standard library, so executors can
    run it without this package installed (it is shipped by value)."""
    def normalise_batch(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            return " ".join(ud.normalize("NFC", text).split()).casefold()

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(normalise_batch, StringType())


def normalised(text) -> Column:
    """Column expression: the normalised form of a title (NULL stays NULL)."""
    return _normaliser()(F.col(text) if isinstance(text, str) else text)

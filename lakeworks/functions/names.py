"""Plain capital letters for printed names, and keys to find names by."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAIN_CAPITALS = "plain_capitals"

# Letters with a stroke, which Unicode doesn't split into letter and accent.
STROKES = {"Ø": "O", "Ł": "L"}


def _accented_capitals() -> dict[str, str]:
    """Each accented Latin capital letter and its base letter."""
    letters = dict(STROKES)
    for char in map(chr, range(0xC0, 0x1F00)):
        base = unicodedata.normalize("NFD", char)[0]
        if base != char and (base in STROKES or "A" <= base <= "Z"):
            letters[char] = STROKES.get(base, base)
    return letters


def register_plain_capitals(spark: SparkSession) -> str:
    """``plain_capitals(name)``: the name in capitals without accents. Accents
    that are characters of their own go as well. Null gives null."""
    letters = _accented_capitals()
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {PLAIN_CAPITALS}(name STRING) RETURNS STRING RETURN "
        f"translate(regexp_replace(upper(name), '[\\\\x{{300}}-\\\\x{{36F}}]', ''), '{''.join(letters)}', '{''.join(letters.values())}')"
    )
    return PLAIN_CAPITALS


SEARCH_KEY = "search_key"


def _search_key(name: str | None) -> str | None:
    if name is None:
        return None
    letters = (c if c.isalnum() else " " for c in unicodedata.normalize("NFKD", name.casefold()) if not unicodedata.combining(c))
    return " ".join(sorted("".join(letters).split()))


@F.pandas_udf(T.StringType())
def search_key(names: pd.Series) -> pd.Series:
    """The words of a name in alphabetical order, without case, accents and
    punctuation, so that 'López, Ana' and 'ana lopez' have the same key. SQL can't
    take compatibility characters apart, so this runs on batches in Python."""
    return names.map(_search_key, na_action="ignore").astype("object")


def register_search_key(spark: SparkSession) -> str:
    """Make ``search_key(name)`` callable from SQL."""
    spark.udf.register(SEARCH_KEY, search_key)
    return SEARCH_KEY

"""Text folding for case- and accent-insensitive comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold_accents(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return bare.casefold().rstrip(" ")


@F.pandas_udf(T.StringType())
def fold_accents_case(s: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks removed, full case folding, trailing blanks
    removed: the comparison key of a case- and accent-insensitive collation."""
    return s.map(_fold_accents)


def _fold_blanks(s: str | None) -> str | None:
    return None if s is None else " ".join(s.split()).casefold()


@F.pandas_udf(T.StringType())
def fold_blanks_case(s: pd.Series) -> pd.Series:
    """Trimmed, inner white space collapsed to one blank, full case folding."""
    return s.map(_fold_blanks)

"""Text helpers: labelled-field extraction and gestalt name similarity."""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def labelled_field(text: Column, label_pattern: str) -> Column:
    """Value of the last line labelled ``label``: the rest of the line, trimmed.

    A labelled line starts, after optional blanks, with the label in any
    case, optional blanks and ':'. No such line, or null text, gives ''.
    Only '\\n' ends a line.
    """
    pattern = rf"(?imd)^[ \t]*{label_pattern}[ \t]*:(.*)$"
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)
    last = F.when(F.size(found) > 0, F.element_at(found, -1)).otherwise(F.lit(""))
    return F.regexp_replace(last, r"^\s+|\s+$", "")


def gestalt_ratio(a: str, b: str) -> float:
    """2M/T ratio of the lower-cased strings; 1.0 for two empty strings."""
    a, b = a.lower(), b.lower()
    if not a and not b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(T.DoubleType())
def name_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Gestalt pattern-matching similarity of two name columns (null reads as '')."""
    return pd.Series([gestalt_ratio(x if isinstance(x, str) else "", y if isinstance(y, str) else "")
                      for x, y in zip(a, b)], dtype="float64")

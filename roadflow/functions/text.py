"""Text helpers: exact decimal labels for doubles and folding of addresses.

Both are small vectorised Python helpers run over per-site tables, which hold
one row per site, never per reading.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _shortest_decimal(x: float) -> str | None:
    if x is None or not np.isfinite(x):
        return None
    return np.format_float_positional(x, unique=True, trim="0")


@F.pandas_udf(StringType())
def double_text(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double.

    Always positional (never an exponent) and with at least one digit after
    the point, for example ``41.08062744140625`` or ``29.0``.
    """
    return pd.Series([None if pd.isna(v) else _shortest_decimal(float(v)) for v in values],
                     dtype=object)


def coordinate_label(lat: Column, lon: Column) -> Column:
    """``lat,lon`` text, null when either part is null."""
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat(double_text(lat), F.lit(","), double_text(lon)))


_SPACES = re.compile(r"\s+")


def fold_text(s: str | None) -> str | None:
    """Fold text for tolerant matching.

    Decompose to NFD, delete combining marks, lower-case, turn dotless i into
    i and collapse each run of white space to one space.
    """
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.lower().replace("ı", "i"))


@F.pandas_udf(StringType())
def fold(values: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`."""
    return pd.Series([None if v is None or (isinstance(v, float) and np.isnan(v))
                      else fold_text(v) for v in values], dtype=object)

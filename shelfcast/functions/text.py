"""Product-name cleanup: Unicode NFKC, white-space runs collapsed, trimmed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfkc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


# Else Spark would move filters on the result below the aggregates that leave distinct names.
_nfkc = _nfkc.asNondeterministic()


def clean_name(name: Column) -> Column:
    """NFKC form, every white-space run (ideographic space included) one ASCII space, trimmed.

    Spark has no Unicode normalization function, so NFKC runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names only.
    """
    collapsed = F.regexp_replace(_nfkc(name), r"(?U)\s+", " ")
    return F.trim(collapsed)

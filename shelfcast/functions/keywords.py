"""Product-type flags from keywords in the product name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SCORING_KEYWORDS, TRAINING_KEYWORDS

RULE_SETS: dict[str, Mapping[str, Sequence[str]]] = {
    "training": TRAINING_KEYWORDS,
    "scoring": SCORING_KEYWORDS,
}
FLAG_NAMES = tuple(TRAINING_KEYWORDS)


def contains_any(name: Column, keywords: Sequence[str]) -> Column:
    """1 when ``name`` holds any keyword as a case-sensitive substring; NULL name gives 0."""
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | name.contains(F.lit(kw))
    return F.coalesce(hit, F.lit(False)).cast("int")


def keyword_columns(name: Column, rules: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """One independent 0/1 column per flag of ``rules``."""
    return {flag: contains_any(name, kws) for flag, kws in rules.items()}


def keyword_flags(df: DataFrame, rules: Mapping[str, Sequence[str]] = TRAINING_KEYWORDS,
                  name_col: str = "sku_name") -> DataFrame:
    return df.withColumns(keyword_columns(F.col(name_col), rules))

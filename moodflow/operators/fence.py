"""An optimisation fence for computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, *outside: str) -> DataFrame:
    """Stop the optimizer from inlining computed columns into later operators.

    Catalyst pushes filters through projections by substituting expressions,
    which would evaluate JSON parsing, regex cleaning and scoring more than
    once. An ``inline`` of a one-element array is a generator it does not
    push filters through; it costs one struct per row. Columns named
    ``outside`` are passed by it, so that rows partitioned by them stay so.
    """
    cols = [c for c in df.columns if c not in outside]
    return df.select(*outside, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))

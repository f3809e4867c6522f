"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Make the columns of ``df`` outputs of a one-row generator.

    Catalyst pushes later filters below projections by substituting column
    definitions into the filter condition; for parsed columns that means running
    the parser again for every reference in the filter.  Filters are not pushed
    through a generator, so parsing happens once per row, in one projection where
    common subexpressions are shared.
    """
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*columns))))

"""Exact top-k rows per group that stays parallel when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_by: str | None = None, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order`` itself).

    With ``salt_by``, each group is first split into ``salts`` sub-groups by a hash of
    that column and only the top k of every sub-group survive; the global top k of a
    group is always among them, so the final ranking sorts at most ``salts * k`` rows
    per group however large the group is.
    """
    cand = df
    if salt_by is not None:
        salt = F.abs(F.xxhash64(F.col(salt_by))) % salts
        w_salt = Window.partitionBy(*group, salt).orderBy(*order)
        cand = df.withColumn("_r", F.row_number().over(w_salt)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)

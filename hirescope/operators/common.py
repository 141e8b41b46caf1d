"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``rank_col``.

    The limit runs first (a bounded top-k per task, then a merge of k rows per
    task), so the numbering window only ever sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Spark plans this as a per-group limit before the shuffle, so each task sends
    at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def scalar(df: DataFrame) -> Column:
    """The single value of a one-row, one-column frame, as an uncorrelated subquery.

    Spark evaluates the subquery once and inlines the value, so totals can be
    used row by row without a join or a trip of data through the driver.
    """
    return df.scalar()

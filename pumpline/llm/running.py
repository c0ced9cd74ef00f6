"""Running totals over a whole table in a global order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.session import stored


def running_totals(
    table: DataFrame,
    order: list[str],
    totals: dict[str, str],
    aggregate: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = Column.__add__,
) -> DataFrame:
    """``table`` with running totals over all rows earlier in ``order``.

    ``totals`` maps each new column to the column it adds up. Rows are
    range-partitioned, so no key gathers in one task; only one total per
    partition is brought together. ``aggregate`` and ``combine`` may be another
    associative pair that starts from 0, such as bitwise exclusive or.
    """
    placed = stored(table.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    parts = placed.groupBy("_part").agg(*(aggregate(F.col(v)).alias(k) for k, v in totals.items()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *(F.coalesce(aggregate(F.col(k)).over(earlier), F.lit(0)).alias(f"_{k}") for k in totals))
    summed = {k: combine(F.col(f"_{k}"), F.coalesce(aggregate(F.col(v)).over(within), F.lit(0))) for k, v in totals.items()}
    return placed.join(F.broadcast(offsets), "_part").withColumns(summed).drop("_part", *(f"_{k}" for k in totals))

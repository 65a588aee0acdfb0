"""Order across tasks: numbering rows, and finding the next row, of a table of any size.

A window without a partition key, or with a crowded one, puts all its rows into one task.
Here Spark first deals the sorted rows into ranges.  Each range is worked on by itself,
and what it needs from the others is a few values of each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.session import ensure_checkpoint_dir


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` dealt into ranges of its sorted rows, with each row's ``range_no``.

    Rows equal in ``order`` share a range, so name enough columns to tell crowded ones apart.
    The result is stored, which keeps the ranges the same for every later step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn("range_no", F.spark_partition_id()).checkpoint()


def running_sums(ranged: DataFrame, order: list[str], sums: dict[str, Column], within: str | None = None) -> DataFrame:
    """Add columns with the sum of some numbers over a row and all before it, in groups ``within`` a column.

    ``ranged`` comes from ``in_ranges``, ordered by ``within`` and ``order``.
    """
    group = [within] if within else []
    own = Window.partitionBy("range_no", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range_no", *group).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    # One row for each range of a group: a crowded group has as many as there are ranges.
    before = totals.select("range_no", *group, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in sums])
    found = ranged.select("*", *[F.sum(value).over(own).alias(f"own_{name}") for name, value in sums.items()])
    if within:
        before = before.withColumnsRenamed({"range_no": "its_range", within: "its_group"})
        same = (F.col("its_range") == F.col("range_no")) & F.col("its_group").eqNullSafe(F.col(within))
        joined = found.join(before, same)
    else:
        joined = found.join(F.broadcast(before), "range_no")
    return joined.select(*ranged.columns, *[(F.col(f"own_{n}") + F.col(f"before_{n}")).alias(n) for n in sums])

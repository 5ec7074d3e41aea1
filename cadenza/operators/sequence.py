"""Ordered numbering without a single-task window.

`row_number()` over an unpartitioned window, or over a window partitioned by
a key that holds a third of the rows, runs in one task. `number_rows` gives
the same numbers with work spread over all tasks:

1. range-partition on (group, order), so a hot group is split over several
   partitions, and sort within each partition;
2. stamp each row with `monotonically_increasing_id`, whose high bits are the
   partition index and whose low bits count rows within it; checkpoint, so
   the stamp is fixed even if an executor is lost;
3. per (partition, group), take the first stamp and the row count (a small
   table: at most partitions + groups rows) and turn the counts into
   offsets with a running sum over partitions;
4. join the offsets back: number = offset + stamp - first stamp + 1.

The input is evaluated once, whatever its size: it is checkpointed before it is dealt out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir

_MID, _PID, _BASE, _OFF, _N = "_seq_mid", "_seq_pid", "_seq_base", "_seq_off", "_seq_n"

def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based position of each row within its group by `order`.

    `order` must be a total order within each group (end it with a unique
    column), so the numbers are deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    stamped = (df.checkpoint(eager=True).repartitionByRange(n, *keys)
               .sortWithinPartitions(*keys)
               .withColumn(_MID, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftrightunsigned(F.col(_MID), 33)
    summary = (stamped.groupBy(pid.alias(_PID), *group)
               .agg(F.min(_MID).alias(_BASE), F.count(F.lit(1)).alias(_N)))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(_OFF, F.coalesce(F.sum(_N).over(before), F.lit(0))).drop(_N)
    s = summary.alias("_s")
    left = stamped.withColumn(_PID, pid).alias("_d")
    cond = F.col(f"_d.{_PID}") == F.col(f"_s.{_PID}")
    for g in group:
        cond = cond & F.col(f"_d.{g}").eqNullSafe(F.col(f"_s.{g}"))
    joined = left.join(s, cond, "inner")
    numbered = joined.select(
        *[F.col(f"_d.{c}") for c in df.columns],
        (F.col(f"_s.{_OFF}") + F.col(f"_d.{_MID}") - F.col(f"_s.{_BASE}") + 1).alias(name),
    )
    return numbered

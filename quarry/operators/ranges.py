"""Point-in-interval join without a nested loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.operators.sizing import broadcast_if_small


def range_join(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               shift: int = 16, how: str = "left") -> DataFrame:
    """Join each point to the range with ``lo <= value <= hi`` (ends inclusive).

    Ranges are cut into bins of ``2**shift`` values and exploded once per bin
    they touch; points carry their own bin. The join is then an equi-join on
    the bin with a residual ``between``, so Spark uses a hash join instead of
    a Cartesian product. The range side is broadcast when it is small enough,
    otherwise both sides shuffle on the bin. Points with a null value keep a
    null bin and (with ``how='left'``) find no range.
    """
    binned = (ranges
              .withColumn("_bin", F.explode(F.sequence(F.shiftright(F.col(lo), shift),
                                                        F.shiftright(F.col(hi), shift)))))
    binned = broadcast_if_small(binned)
    p = points.withColumn("_pbin", F.shiftright(F.col(value), shift))
    cond = ((p["_pbin"] == binned["_bin"])
            & (p[value] >= binned[lo]) & (p[value] <= binned[hi]))
    return p.join(binned, cond, how).drop("_pbin", "_bin")

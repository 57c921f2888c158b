"""Global ordering with positions, without funnelling rows through one task.

A window with no partitioning would move every row to a single task. Instead
the rows are range-partitioned and sorted (many tasks), the sorted result is
checkpointed to the shared folder so it can be read twice consistently, the
per-partition row counts (one small row per partition) give each partition's
starting offset, and each row's position is its offset plus its index within
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

_PID = "__pid"
_IDX = "__idx"


def with_global_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Sort ``df`` by ``order`` (ascending, nulls first) and add a 1-based ``name``."""
    spark = df.sparkSession
    shared_root(spark)
    cols = [F.col(c).asc_nulls_first() for c in order]
    sorted_df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_IDX),
    ).checkpoint(eager=True)
    # One row per partition: its size bounds what the driver collects and what
    # is broadcast back, whatever the data volume.
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for pid, n in sorted((r[_PID], r["n"]) for r in counts):
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, __offset long")
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    within = F.col(_IDX) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offset_df), _PID)
        .withColumn(name, (F.col("__offset") + within + 1).cast("bigint"))
        .drop(_PID, _IDX, "__offset")
    )

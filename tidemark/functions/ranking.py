"""Global positions without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here the rows are
range-partitioned on the sort key (Spark samples the key, so a hot value does not stay in
one partition when the key is unique), sorted within each partition, numbered locally, and
shifted by the row counts of the partitions before them (one number per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_LOCAL_MASK = (1 << 33) - 1


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order``; the order must be total.

    The range-partitioned, numbered rows are checkpointed before the offsets are taken, so a
    recomputation after a lost executor cannot draw other range bounds.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    numbered = cut_lineage(numbered)
    # One count per partition: a list bounded by the partition count, as zipWithIndex uses.
    counts = dict(numbered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_part") + 1)
    return numbered.withColumn(
        name, (offset + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + 1).cast("long")
    ).drop("_mid", "_part")

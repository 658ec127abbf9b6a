"""Work on all pairs within buckets, cut into blocks that fit one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """Give each member of a bucket the block pairs in which it meets the other members.

    `members` has `bucket` and `spread` (a hash of the member), `sizes` has `bucket` and `weight`.
    A bucket is cut into weight/block blocks by the hash. Adds `left`, `right` (the pair of blocks)
    and `own` (the member's block): every two members of a bucket meet in one pair of blocks if
    their blocks differ, and in the pair (own, own) if not.
    """
    blocks = sizes.select("bucket", F.ceil(F.col("weight") / block).cast("int").alias("blocks"))
    mine = F.pmod("spread", "blocks").cast("int")
    return (
        members.join(blocks, "bucket").withColumn("own", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
        .drop("blocks", "other")
    )

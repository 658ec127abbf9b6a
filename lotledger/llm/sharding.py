"""Balanced label propagation: documents into shards of equal size, linked ones together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.numbering import numbered
from lotledger.llm.storage import written

LARGE = 16  # units above this part of a shard choose their shards first


def _moves(votes: DataFrame, shards: int, quota: int, turn: int) -> DataFrame:
    """(unit, to): the split units that move to one shard in this round.

    A unit asks for the shard where most of it lies, among those with room for all of it; if none of
    these holds a part of it, it asks for any shard with room. A shard takes the largest units first.
    """
    spark = votes.sparkSession
    loads = votes.where("n = size").groupBy("shard").agg(F.sum("n").alias("load"))
    rooms = (
        spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(loads, "shard", "left")
        .select("shard", (F.lit(quota) - F.coalesce("load", F.lit(0))).alias("room"))
    )
    one_row = F.broadcast(rooms.agg(F.collect_list(F.struct("shard", "room")).alias("rooms")))
    parts = votes.where("n < size").groupBy("unit", "size").agg(F.collect_list(F.struct("n", F.xxhash64("unit", "shard"), "shard")).alias("parts"))
    draw = F.xxhash64("unit", F.lit(turn))
    asks = written(
        parts.join(one_row)
        .withColumn("free", F.transform(F.filter("rooms", lambda r: r.room >= F.col("size")), lambda r: r.shard))
        .where(F.size("free") > 0)
        .withColumn("near", F.array_max(F.filter("parts", lambda p: F.array_contains("free", p.shard))).shard)
        .withColumn("to", F.coalesce("near", F.get("free", F.pmod(draw, F.size("free")).cast("int"))))
        .select("unit", "size", "to")
    )
    # Units of one size are interchangeable, so the running totals need a row for each shard and size only.
    larger = Window.partitionBy("to").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    taken = (
        asks.groupBy("to", "size").agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("size")).over(larger), F.lit(0)))
        .join(F.broadcast(rooms.withColumnRenamed("shard", "to")), "to")
        .select("to", "size", F.floor((F.col("room") - F.col("before")) / F.col("size")).alias("fit")).where("fit > 0")
    )
    return numbered(asks, ["to", "size"], draw, "place").join(taken, ["to", "size"]).where("place < fit").select("unit", "to")


def propagate(rows: DataFrame, shards: int) -> DataFrame:
    """Move rows towards their neighbours' shards and add `linked`: the row has neighbours, all of them in its shard.

    `rows` has `unit` (rows with the same unit are linked) and `shard` (a first label, drawn by hash).
    Rounds go on until every unit lies in one shard or no shard has room for it; large units come
    first, while there is most room. The rounds work on the number of a unit's rows in each shard, and
    the rows meet their new shard by unit and first label, so no task gets a large unit whole.
    """
    quota = rows.count() // shards
    votes = rows.groupBy("unit", "shard").agg(F.count("*").alias("n"))
    votes = votes.withColumn("size", F.sum("n").over(Window.partitionBy("unit"))).where("size > 1")
    first = votes = written(votes)
    turn = 0
    for least in (quota // LARGE, 1):
        while True:
            turn += 1
            moves = written(_moves(votes.where(F.col("size") > least), shards, quota, turn))
            if moves.isEmpty():
                break
            stay = votes.join(moves, "unit", "left_anti")
            whole = votes.groupBy("unit").agg(F.first("size").alias("n")).join(moves, "unit")
            votes = written(stay.unionByName(whole.select("unit", F.col("to").alias("shard"), "n", F.col("n").alias("size"))))
    whole = first.select("unit", "shard").join(votes.where("n = size").select("unit", F.col("shard").alias("to")), "unit")
    return written(
        rows.join(whole, ["unit", "shard"], "left")
        .withColumn("linked", F.col("to").isNotNull()).withColumn("shard", F.coalesce("to", "shard")).drop("to")
    )


def level(rows: DataFrame, shards: int) -> DataFrame:
    """Set `shard` and `slot` so that row counts differ by one at most.

    Rows above a shard's quota, unlinked ones first, go to free places elsewhere. Every shard's
    slots run from 0 without gaps. Apart from the numbering, all tables here have a row a shard.
    """
    spark = rows.sparkSession
    total = rows.count()
    rows = written(numbered(rows, ["shard", "linked"], F.xxhash64("spread", "unit"), "place"))
    counts = rows.groupBy("shard").agg(F.count("*").alias("n"), F.sum(F.col("linked").cast("long")).alias("n_linked"))
    running = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(counts, "shard", "left").na.fill(0)
        .withColumn("quota", F.lit(total // shards) + (F.col("shard") < total % shards).cast("long"))
        .withColumn("over", F.greatest(F.lit(0), F.col("n") - F.col("quota")))
        .withColumn("free", F.greatest(F.lit(0), F.col("quota") - F.col("n")))
        .withColumn("over_from", F.coalesce(F.sum("over").over(running), F.lit(0)))
        .withColumn("free_from", F.coalesce(F.sum("free").over(running), F.lit(0)))
    )
    plan = written(plan)  # one row a shard
    placed = rows.join(F.broadcast(plan.select("shard", "quota", "n_linked", "over_from")), "shard").withColumn(
        "slot", F.when(F.col("linked"), F.col("place")).otherwise(F.col("place") + F.col("n_linked"))
    )
    target = plan.where("free > 0").select(F.col("shard").alias("to"), "n", "free", "free_from")
    spare = F.when(F.col("slot") >= F.col("quota"), F.col("slot") - F.col("quota") + F.col("over_from"))
    return (
        placed.withColumn("spare", spare)
        .join(F.broadcast(target), F.expr("spare >= free_from and spare < free_from + free"), "left")
        .withColumn("slot", F.when(F.col("to").isNull(), F.col("slot")).otherwise(F.col("n") + F.col("spare") - F.col("free_from")))
        .withColumn("shard", F.coalesce("to", "shard"))
        .drop("to", "n", "free", "free_from", "quota", "n_linked", "over_from", "spare", "place")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents (doc_id, text) out to `shards` shards: doc_id, size, text_crc32, shard, slot.

    Equal texts count as linked and end in one shard as long as one has room for them; a group of
    copies larger than a whole shard is cut into pieces of about 80 % of one first. Row counts of shards
    differ by one at most. A null text counts as empty, size is the text's UTF-8 bytes plus 16,
    repeated rows are dealt out one by one, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.monotonically_increasing_id()).alias("spread"),
    ))
    quota = max(1, rows.count() // shards)
    # Fewer groups than shards are larger than one shard, so this table is small.
    large = rows.groupBy("text_key", "size").count().where(F.col("count") > quota)
    large = large.select("text_key", "size", F.ceil(F.col("count") / (0.8 * quota)).alias("pieces"))
    rows = written(
        rows.join(F.broadcast(large), ["text_key", "size"], "left")
        .withColumn("unit", F.xxhash64("text_key", "size", F.pmod("spread", F.coalesce("pieces", F.lit(1)))))
        .withColumn("shard", F.pmod(F.xxhash64("spread"), F.lit(shards)).cast("int"))
        .drop("text_key", "pieces")
    )
    return level(propagate(rows, shards), shards).select("doc_id", "size", "text_crc32", "shard", "slot")

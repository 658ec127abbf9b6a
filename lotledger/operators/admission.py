"""All-or-nothing admission of requests for regular accounts, set-based.

For an account whose open lots and requests are all above zero, with capacity
``C`` and ``spent`` starting at 0, a request ``w`` (in withdraw_order) is paid
iff ``spent + w <= C``, and only then added to ``spent``. A refusal consumes
nothing, so a later smaller request may still pass: admission is a fold, not a
running total. It is computed in rounds that each handle many requests at once:

1. Requests whose running total (over the requests still in play) fits in the
   room are accepted; let ``used`` be what they take.
2. The first request past the room is refused; so is every later one larger
   than ``room - used``, since the room only shrinks.
3. What remains is *contested*; the next round starts from ``room - used``.

Each round is a blocked running total (see :mod:`lotledger.operators.running`)
plus two small per-account aggregates, and the requests stay hash-partitioned
on (account, block) across rounds. Once no account has many contested requests
left, these are folded per account with a JVM-side ``aggregate``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.running import BLOCK, order_block, running_sums
from lotledger.session import materialize

KEY = "account_id"
ORDER = "withdraw_order"


def admission_rounds(requests: DataFrame, capacity: DataFrame, block: Column, levels: int = 2) -> Iterator[DataFrame]:
    """The decisions of one round after another, for as long as the caller asks and requests are contested.

    ``requests`` and ``capacity`` are those of :func:`admit_regular`. Each round has a row for every
    request that was undecided before it: account_id, withdraw_order, seq, cents, outcome ('accepted',
    'refused' or 'contested') and room_next, what its account has left. Every round settles at least
    the first contested request of each account, so the rounds end.
    """
    state = requests.select(KEY, ORDER, "seq", "cents")
    room = capacity.select(KEY, F.col("capacity").alias("room"))
    while True:
        ranked, blocks = running_sums(
            state, KEY, ["seq"], {"rs": F.col("cents")}, block, attach=room, levels=levels
        )
        ranked = ranked.withColumn("room", F.coalesce(F.col("room"), F.lit(0)))
        fits = F.col("rs") <= F.col("room")
        # The windowed rows feed both the per-account room and the decisions: compute them once.
        ranked = materialize(ranked.select(KEY, ORDER, "seq", "cents", BLOCK, "rs", "room", fits.alias("fits")))
        room_next = ranked.groupBy(KEY).agg(
            (F.max("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("rs"))), F.lit(0))).alias("room_next")
        )
        decisions = ranked.join(blocks.join(room_next, KEY, "left"), [KEY, BLOCK], "left").select(
            KEY,
            ORDER,
            "seq",
            "cents",
            F.coalesce(F.col("room_next"), F.lit(0)).alias("room_next"),
            F.when(F.col("fits"), F.lit("accepted"))
            .when(F.col("cents") > F.coalesce(F.col("room_next"), F.lit(0)), F.lit("refused"))
            .otherwise(F.lit("contested"))
            .alias("outcome"),
        )
        decisions = materialize(decisions)
        yield decisions
        contested = decisions.where(F.col("outcome") == "contested")
        state = contested.select(KEY, ORDER, "seq", "cents")
        # Only accounts that still have contested requests need a room for the next round.
        room = contested.groupBy(KEY).agg(F.max("room_next").alias("room"))


def admit_regular(
    requests: DataFrame,
    capacity: DataFrame,
    block: Column | None = None,
    levels: int = 2,
    fold_limit: int = 4096,
) -> DataFrame:
    """Decide each request of regular accounts.

    ``requests``: account_id, withdraw_order, seq, cents (all > 0). ``seq`` is
    the processing order within the account (unique; withdraw_order itself, or
    e.g. (batch_id, withdraw_order)) and ``block`` a block number non-decreasing
    in it. ``capacity``: account_id, capacity (cents; accounts without open lots
    may be absent). Returns account_id, withdraw_order, seq, cents, accepted.

    Rounds run while some account still has more than ``fold_limit`` contested
    requests, so the final per-account fold never holds more of them.
    """
    if block is None:
        block = order_block(F.col(ORDER), 1 << 14)
    decided: list[DataFrame] = []
    for decisions in admission_rounds(requests, capacity, block, levels):
        decided.append(
            decisions.where(F.col("outcome") != "contested").select(
                KEY, ORDER, "seq", "cents", (F.col("outcome") == "accepted").alias("accepted")
            )
        )
        contested = decisions.where(F.col("outcome") == "contested")
        state = contested.select(KEY, ORDER, "seq", "cents")
        room = contested.groupBy(KEY).agg(F.max("room_next").alias("room"), F.count(F.lit(1)).alias("_left"))
        # One small aggregate over the checkpointed rows decides whether another round is needed.
        most = room.agg(F.max("_left")).first()[0] or 0
        if most <= fold_limit:
            break
    if not most:
        return reduce(DataFrame.unionByName, decided)

    # The few requests still contested: an exact fold per account, in withdraw_order.
    items = state.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("seq", ORDER, "cents"))).alias("items"))
    folded = items.join(room.select(KEY, "room"), KEY, "left").select(
        KEY,
        F.explode(
            F.aggregate(
                "items",
                F.struct(F.coalesce(F.col("room"), F.lit(0)).cast("long").alias("room"),
                         F.array().cast("array<bigint>").alias("paid")),
                lambda acc, x: F.when(
                    x["cents"] <= acc["room"],
                    F.struct(
                        (acc["room"] - x["cents"]).alias("room"),
                        F.array_append(acc["paid"], x[ORDER]).alias("paid"),
                    ),
                ).otherwise(acc),
            )["paid"]
        ).alias(ORDER),
    )
    last = (
        state.join(folded.withColumn("_paid", F.lit(True)), [KEY, ORDER], "left")
        .select(KEY, ORDER, "seq", "cents", F.coalesce(F.col("_paid"), F.lit(False)).alias("accepted"))
    )
    return reduce(DataFrame.unionByName, [*decided, last])


def admission_profile(requests: DataFrame, capacity: DataFrame, block: Column, levels: int = 2) -> DataFrame:
    """account_id, round, contested: the requests of each account that each round leaves undecided.

    Inputs are those of :func:`admit_regular`. Rounds run until none is left, without the final fold.
    """
    rounds: list[DataFrame] = []
    for decisions in admission_rounds(requests, capacity, block, levels):
        left = F.count(F.when(F.col("outcome") == "contested", 1)).alias("contested")
        rounds.append(decisions.groupBy(KEY).agg(left).withColumn("round", F.lit(len(rounds) + 1).cast("long")))
        if decisions.where(F.col("outcome") == "contested").isEmpty():
            return reduce(DataFrame.unionByName, rounds)

"""Near-duplicate documents: SetSketch registers, banded, judged by likelihood and then verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import components, least_reachable
from lotledger.llm.pair_blocks import pair_blocks
from lotledger.llm.storage import written
from lotledger.llm.text_hashes import U64, byte_blocks, mixed, shingle_sets

REGISTERS = 200
MISSED = 0.0005  # share of pairs just at the threshold that may agree in no band
RATIO = 1.001  # base of the exponential spacing
TOP = (1 << 16) - 2
MARGIN = 0.12  # pairs estimated this far below the threshold, over four standard errors, aren't verified
BLOCK = 2_000_000  # shingles that one side of a comparison holds

_odd = mixed(np.arange(1, REGISTERS + 1, dtype=U64))
_FACTORS = ((_odd >> U64(32)).astype(np.uint32) | np.uint32(1))[:, None]
_SHIFTS = (_odd & U64(0xFFFFFFFF)).astype(np.uint32)[:, None]
_MIX = mixed(np.arange(REGISTERS, dtype=U64) + U64(77)) | U64(1)
#: Smallest hash (of 32 bits) at which a register still has its value: registers by bisection.
_EDGES = -np.expm1(-(RATIO ** -np.arange(0.0, 40_000.0)))[::-1] * 2.0**32


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes.

    Each register holds the truncated, negated logarithm of the least of exponentially distributed
    values, one a shingle. The sketch of a union is the maximum of the sketches, register by register.
    """
    low = np.full((REGISTERS, 1), 0xFFFFFFFF, np.uint32)
    values = (shingles >> U64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, (((values[at : at + 1024] ^ _SHIFTS) * _FACTORS)).min(1, keepdims=True), out=low)
    return np.minimum(len(_EDGES) - np.searchsorted(_EDGES, low[:, 0] + 0.5), TOP).astype(np.uint16)


def estimate(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Similarity of one set to others: the value under which the registers' order is most likely.

    With u and v the sets' shares of their summed sizes, a register of the first is larger with
    probability p(u - vJ), smaller with p(v - uJ) and equal otherwise, where p(x) = -log_b(1 - x(b-1)/b).
    """
    more, less = (others < one).sum(1), (others > one).sum(1)
    u = n_one / (n_one + n_others)
    v = 1 - u
    grid = np.linspace(0, 1, 101)[:, None] * np.minimum(u / v, v / u)
    p = lambda x: np.clip(-np.log1p(-x * (RATIO - 1) / RATIO) / np.log(RATIO), 1e-12, 1 - 1e-12)
    a, b = p(u - v * grid), p(v - u * grid)
    likely = more * np.log(a) + less * np.log(b) + (one.size - more - less) * np.log(np.maximum(1 - a - b, 1e-12))
    return grid[likely.argmax(0), np.arange(len(u))]


def band_width(percent: int) -> int:
    """Registers a band: the most with which sets that share `percent` per cent agree in one, but for MISSED of them.

    Below 4 % even single registers miss more.
    """
    missed = lambda width: (1 - (percent / 100) ** width) ** (REGISTERS // width)
    return max((width for width in range(1, REGISTERS + 1) if missed(width) <= MISSED), default=1)


def _sketches(words: int, percent: int):
    width = band_width(percent)
    count = REGISTERS // width
    mix = _MIX[: count * width].reshape(count, width)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, offsets in byte_blocks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, words))
                sizes = [len(own) for own in sets]
                keys = [(int(own.sum()) ^ (len(own) << 40)) - (1 << 63) if len(own) else None for own in sets]
                some = [registers(own) for own in sets if len(own)]
                bands = np.array(some, U64).reshape(-1, REGISTERS)[:, : count * width].reshape(-1, count, width)
                bands = mixed((bands * mix).sum(2)).view(np.int64)
                ends = np.cumsum([0] + [count * (n > 0) for n in sizes], dtype=np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), bands],
                    ["doc_id", "n_shingles", "set_key", "bands"])

    return sketch


def _sets(words: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, offsets in byte_blocks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, words))
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return gather


def verified_links(ids: np.ndarray, sets: list[np.ndarray], own: np.ndarray, split: bool, percent: int) -> np.ndarray:
    """The smallest id that links within one bucket lead to, for each of its documents.

    Only documents not yet joined are compared: first by registers, then on their full sets.
    """
    tops = np.arange(len(ids))
    order = np.argsort(ids)
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([registers(s) for s in sets]) if len(ids) > 2 else None
    for place, at in enumerate(order[1:], 1):
        before = order[:place]
        before = before[(tops[before] != tops[at]) & (100 * np.minimum(sizes[before], sizes[at]) >= percent * np.maximum(sizes[before], sizes[at]))]
        if split:
            before = before[own[before] != own[at]]
        if sketches is not None and len(before):
            before = before[estimate(sketches[at], sizes[at], sketches[before], sizes[before]) >= percent / 100 - MARGIN]
        for other in before:
            if tops[other] != tops[at]:
                shared = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
                if 100 * shared >= percent * (sizes[at] + sizes[other] - shared):
                    tops[tops == tops[at]] = tops[other]
    return least_reachable(ids, np.arange(len(ids)), tops)


def near_documents(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Documents are linked if their sets of `words`-word shingles share at least `percent` per cent of
    their union; component_id is the smallest doc_id that links lead to and kept marks it. A null
    text and one without words have no shingles and link with nothing. doc_id must be unique, or
    rows that share it count as one document each.

    Documents with equal sets are represented by one of them. Buckets of equal bands that hold the
    same documents count once, and a bucket with over BLOCK shingles is compared in pairs of blocks.
    """
    text = docs.select("doc_id", "text")
    sketched = written(text.mapInArrow(_sketches(words, percent), "doc_id long, n_shingles long, set_key long, bands array<long>"))
    alike = sketched.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands"), F.count("*").alias("n"))
    alike = written(alike)
    members = alike.select(F.col("a").alias("doc_id"), "n_shingles", F.xxhash64("a").alias("spread"), F.posexplode("bands").alias("band", "key")).withColumn(
        "bucket", F.xxhash64("band", "key")).drop("band", "key")
    sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.sum(F.col("spread").cast("decimal(20,0)")).alias("who"))
        .where("n > 1").groupBy("n", "weight", "who").agg(F.min("bucket").alias("bucket"))
    )
    met = written(pair_blocks(members, sizes, BLOCK).select("bucket", "left", "right", "own", "doc_id"))
    groups = max(1, met.count() // 2_000 + 1)
    met = met.withColumn("group", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(groups)))
    asked = text.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = asked.mapInArrow(_sets(words), "doc_id long, shingles binary")

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        ids, own = frame["doc_id"].to_numpy(), frame["own"].to_numpy()
        out = []
        for (_, left, right), at in frame.groupby(["bucket", "left", "right"]).indices.items():
            if len(at) > 1:
                found = [np.frombuffer(frame["shingles"].iat[i], U64) for i in at]
                tops = verified_links(ids[at], found, own[at], left != right, percent)
                out.append(pd.DataFrame({"a": ids[at], "b": tops})[ids[at] != tops])
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    links = met.join(sets, "doc_id").groupBy("group").applyInPandas(verify, "a long, b long")
    tops = components(links).withColumnRenamed("node", "a")
    classes = alike.select("set_key", "n_shingles", "a").join(tops, "a", "left").select("set_key", "n_shingles", F.coalesce("component", "a").alias("component"))
    return (
        sketched.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )

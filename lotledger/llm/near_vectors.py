"""Near-duplicate vectors: iterative quantisation, multi-index Hamming tables and an exact rerank."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import components, least_reachable
from lotledger.llm.pair_blocks import pair_blocks
from lotledger.llm.storage import written

FIT_SAMPLE = 10_000
MISSED = 0.02  # share of pairs just at the threshold that the tables may miss
BLOCK = 2_000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) with length 1 in double precision, without null, zero and non-finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    return rows.withColumn("norm", F.sqrt(square)).where("norm > 0").select(
        "vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("v"))


def learn_codes(sample: np.ndarray, rotations: int, rng: np.random.Generator, steps: int = 30) -> np.ndarray:
    """Projections (dimensions x bits) whose signs are balanced binary codes.

    Each rotation R starts at random and then alternates between the codes B = sign(XR) and the R
    that brings XR closest to B, which is the orthogonal Procrustes solution.
    """
    dims = sample.shape[1]
    parts = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn > 0, 1.0, -1.0))
            turn = left @ right
        parts.append(turn)
    return np.hstack(parts)


def threshold_pairs(sample: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors with a cosine of `threshold`: sampled ones, turned towards one another or in any direction."""
    pairs = []
    for towards in (np.roll(sample, 1, 0), np.random.default_rng(1).standard_normal(sample.shape)):
        across = towards - (towards * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(across, axis=1, keepdims=True)
        some = length[:, 0] > 1e-6
        if some.any():
            pairs.append((sample[some], threshold * sample[some] + math.sqrt(1 - threshold**2) * across[some] / length[some]))
    return pairs


def fit_tables(sample: np.ndarray, rows: int, threshold: float) -> tuple[np.ndarray, np.ndarray, int, int]:
    """(centre, projections, bits a table key, tables) for `rows` vectors like those of the sample.

    Keys grow with the logarithm of the rows, so buckets of unrelated vectors keep their size. Two
    vectors at the threshold differ in a bit with probability angle/pi, which gives the least number
    of tables. Centring widens the angle if all vectors share a direction, so tables are added until
    the codes miss no more than MISSED of pairs built at the threshold. If that takes over twice as
    many, keys get shorter; without any bits, all vectors are compared.
    """
    centre, rng, dims = sample.mean(0), np.random.default_rng(0), sample.shape[1]
    pairs = threshold_pairs(sample[:4_000], threshold)
    codes, longest = np.empty((dims, 0)), max(8, math.ceil(math.log2(max(rows, 1) / 16)))
    least = lambda bits: math.ceil(math.log(MISSED) / math.log(1 - (1 - math.acos(threshold) / math.pi) ** bits))
    for bits in range(longest, 0, -1):
        tables = least(bits)
        while tables <= 2 * least(longest):
            if lacking := max(0, math.ceil(tables * bits / dims) - codes.shape[1] // dims):
                codes = np.hstack([codes, learn_codes(sample - centre, lacking, rng)])
            signs = lambda x: ((x - centre) @ codes[:, : tables * bits] > 0).reshape(len(x), tables, bits)
            missed = max((1 - (signs(a) == signs(b)).all(2).any(1).mean() for a, b in pairs), default=0.0)
            if missed <= MISSED:
                return centre, codes, bits, tables
            if missed == 1:
                break
            tables = max(tables + 1, math.ceil(tables * math.log(MISSED) / math.log(missed)))
    return centre, np.empty((dims, 0)), 0, 1


def link_block(ids: np.ndarray, keys: np.ndarray, vectors: np.ndarray, own: np.ndarray, left: int, right: int, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(links of each row, smallest id that links lead to) among the pairs that belong to this meeting.

    A pair belongs to the first table in which its keys agree, and to the blocks `left` and `right`.
    """
    rows, others = [], []
    for at in range(0, len(ids), 512):
        near = vectors[at : at + 512] @ vectors.T >= threshold
        if left != right:
            near &= own[at : at + 512, None] != own[None, :]
        r, o = np.nonzero(near)
        r += at
        new = r != o
        for earlier in range(table):
            new &= keys[r, earlier] != keys[o, earlier]
        rows.append(r[new].astype(np.int32))
        others.append(o[new].astype(np.int32))
    r, o = np.concatenate(rows), np.concatenate(others)
    return np.bincount(r, minlength=len(ids)), least_reachable(ids, r, o)


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Rows with a cosine of at least `threshold` are linked; component_id is the smallest vec_id that
    links lead to and kept marks it. Vectors that are null, zero or hold null or non-finite
    components link with nothing. The rotations are fitted on at most FIT_SAMPLE vectors; every
    vector is indexed. Pairs are counted where they meet and never written out. A bucket with more
    than BLOCK vectors is compared in pairs of blocks by several tasks. vec_id must be unique.
    """
    units = written(unit_vectors(vectors))
    total = units.count()
    everyone = vectors.select("vec_id")
    if not total:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = np.array([r.v for r in units.orderBy(F.xxhash64("vec_id")).limit(FIT_SAMPLE).collect()])
    centre, codes, bits, tables = fit_tables(sample, total, threshold)
    weights = 1 << np.arange(bits, dtype=np.int64)

    def index(batches):
        for batch in batches:
            x = np.array(batch.column("v").to_pylist()).reshape(batch.num_rows, -1)
            signs = ((x - centre) @ codes > 0)[:, : tables * bits].reshape(len(x), tables, bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(list(signs @ weights), pa.list_(pa.int64()))], ["vec_id", "v", "keys"])

    indexed = written(units.mapInArrow(index, "vec_id long, v array<double>, keys array<long>"))
    members = indexed.select("vec_id", F.xxhash64("vec_id").alias("spread"), F.posexplode("keys").alias("table", "key")).withColumn(
        "bucket", F.struct("table", "key"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("weight")).where("weight > 1")
    met = pair_blocks(members.select("bucket", "spread", "vec_id"), sizes, BLOCK)
    # Small buckets share a task; each group below holds about BLOCK vectors.
    groups = total * tables // BLOCK + 1
    met = met.withColumn("group", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(groups)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, own = frame["vec_id"].to_numpy(), frame["own"].to_numpy()
        x, keys = np.array(frame["v"].tolist()), np.array(frame["keys"].tolist())
        out = []
        for (table, _, left, right), at in frame.groupby(["table", "key", "left", "right"]).indices.items():
            if len(at) > 1:
                counts, tops = link_block(ids[at], keys[at], x[at], own[at], left, right, table, threshold)
                hit = counts > 0
                out.append(pd.DataFrame({"vec_id": ids[at][hit], "n": counts[hit], "top": tops[hit]}))
        return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "n": [], "top": []})

    found = written(
        met.join(indexed, "vec_id").select("group", "vec_id", "v", "keys", "own", "left", "right", "bucket.table", "bucket.key")
        .groupBy("group").applyInPandas(compare, "vec_id long, n long, top long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    tops = components(found.select(F.col("vec_id").alias("a"), F.col("top").alias("b")))
    return (
        everyone.join(counts, "vec_id", "left").join(tops.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )

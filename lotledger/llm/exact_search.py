"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import written

ROTATION_SAMPLE = 5_000
ROWS_PER_BLOCK = 8_192
HEAD = 16  # rotated dimensions that the first partial sum takes


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component; vectors that are null, empty or not finite are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


def rotation(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of a sample of at most ROTATION_SAMPLE vectors, strongest direction first.

    The rotation only decides how early a candidate is given up, never which candidates are returned.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).collect()
    return np.linalg.svd(np.array([r.v for r in rows], float), full_matrices=True)[2].T


def search_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int) -> tuple:
    """The k best candidates of one block for each query: (row of the query, id, score).

    Candidates run by descending length. With q = (q1, q2) and x = (x1, x2) after the rotation,
    q.x <= q1.x1 + |q2| |x2|, so a candidate whose bound is below the k-th score so far is dropped,
    and a query ends at the first stretch whose longest vector can't reach that score. What is left
    gets its exact integer score.
    """
    order = np.lexsort((ids, -np.einsum("ij,ij->i", vectors, vectors)))
    ids, vectors = ids[order], vectors[order]
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).astype(float))
    turned, asked = vectors @ turn, queries @ turn
    rest, asked_rest = (np.sqrt((x[:, HEAD:] ** 2).sum(1)) for x in (turned, asked))
    asked_norms = np.sqrt((asked**2).sum(1))
    out: list[list[np.ndarray]] = [[], [], []]
    for row, query in enumerate(queries):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, max(4 * k, 256)
        while at < len(ids):
            least = best[-1] if len(best) == k else -np.inf
            slack = 1e-6 * (1 + asked_norms[row] * norms[at])  # covers rounding of the bounds
            if asked_norms[row] * norms[at] + slack < least:
                break
            part = slice(at, at + step)
            bound = turned[part, :HEAD] @ asked[row, :HEAD] + asked_rest[row] * rest[part]
            near = at + np.flatnonzero((bound + slack >= least) & (ids[part] != query_ids[row]))
            best_ids = np.concatenate([best_ids, ids[near]])
            best = np.concatenate([best, vectors[near] @ query])
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            at, step = at + step, 2048
        for x, y in zip(out, (np.full(len(best), row), best_ids, best), strict=True):
            x.append(y)
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in out)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of each query row.

    Candidates are all rows but the query's own vec_id; ties go to the smaller vec_id. Components
    become floor(scale * x). Null vectors and those holding null or non-finite components take no
    part, and all vectors must have one length. Blocks of queries meet blocks of candidates of
    similar length; each meeting returns k rows a query at most.
    """
    spark = vectors.sparkSession
    rows = written(integer_vectors(vectors, scale))
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    turn = rotation(rows)
    blocks, query_blocks = (n // ROWS_PER_BLOCK + 1 for n in (total, rows.where(is_query).count()))
    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = rows.withColumn("asks", F.lit(False)).withColumn("block", hashed(blocks)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = rows.where(is_query).withColumn("asks", F.lit(True)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("query_block", hashed(query_blocks))

    def best(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        values = np.array(table.column("v").to_pylist(), np.int64)
        row, found, score = search_block(values[asks], ids[asks], ids[~asks], values[~asks], turn, k) if asks.any() and not asks.all() else [np.empty(0, np.int64)] * 3
        return pa.table({"query_id": ids[asks][row], "vec_id": found, "score": score})

    found = candidates.select("block", "query_block", "asks", "vec_id", "v").unionByName(
        queries.select("block", "query_block", "asks", "vec_id", "v")
    ).groupBy("block", "query_block").applyInArrow(best, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

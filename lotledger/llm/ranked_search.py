"""Ranked search for texts: exact top k by term weights, term at a time with a limited set of accumulators.

Documents are indexed once, in segments that hold the postings of the terms that queries use.
Every segment then answers all queries on its own: rarest term first, until no document without an
accumulator can reach the k-th partial score; from there on only the survivors are updated. Nothing
but each segment's best k documents is shuffled, so a term in every document is no hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import written
from lotledger.llm.text_hashes import in_stretches

POSTINGS = 1_000_000  # postings of a segment, from which the next one starts
QUERY_BYTES = 4 << 20  # text of the queries answered together
#: Terms are letters and digits, and all characters beyond ASCII; A-Z are lower-cased.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_SEGMENT = "n_docs long, n_terms long, terms array<int>, found_in array<int>, ids binary, lengths binary, places binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_FOLDED).split()


class _Segment(NamedTuple):
    """Postings of some documents: those of the i-th term lie between starts[i] and starts[i + 1]."""

    ids: np.ndarray
    terms: dict[int, int]
    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray
    top_gains: np.ndarray


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Segments of the documents' postings, for the terms of `vocabulary`."""

    def segment(ids: list, lengths: list, sizes: list, terms: list, counts: list) -> pa.RecordBatch:
        terms_, places = np.array(terms, np.int32), np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        by_term = np.argsort(terms_, kind="stable")
        known, found_in = np.unique(terms_, return_counts=True)
        n = np.array(lengths, np.int64)
        columns = [[int((n > 0).sum())], [int(n.sum())], [known], [found_in.astype(np.int32)], [np.array(ids, np.int64).tobytes()], [n.tobytes()],
                   [places[by_term].tobytes()], [np.array(counts, np.int32)[by_term].tobytes()]]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _SEGMENT.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: tuple[list, ...] = ([], [], [], [], [])
        ids, lengths, sizes, terms, counts = parts
        for batch in in_stretches(batches, 1 << 20):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = terms_of(text or b"")
                found = Counter(map(vocabulary.get, words))
                del found[None]
                ids.append(doc_id)
                lengths.append(len(words))
                sizes.append(len(found))
                terms.extend(found.keys())
                counts.extend(found.values())
            if len(terms) + len(ids) >= POSTINGS:
                yield segment(*parts)
                for part in parts:
                    part.clear()
        if ids:
            yield segment(*parts)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(build, _SEGMENT)


def _opened(row: dict, n_docs: int, n_terms: int) -> _Segment:
    """A stored segment with what each posting adds to a score, before the term's weight."""
    lengths, places, counts = (np.frombuffer(row[c], k) for c, k in (("lengths", np.int64), ("places", np.int32), ("counts", np.int32)))
    length_part = 10 + 90 * lengths * n_docs // n_terms
    tf = counts.astype(np.int64)
    gains = 1_000_000_000 * tf // (1000 * tf + 8 * length_part[places])
    starts = np.concatenate([[0], np.cumsum(row["found_in"], dtype=np.int64)])
    tops = np.maximum.reduceat(gains, starts[:-1]) if len(gains) else gains
    return _Segment(np.frombuffer(row["ids"], np.int64), {t: i for i, t in enumerate(row["terms"])}, starts, places, gains, tops)


def best_in_segment(segment: _Segment, terms: list[tuple[int, int]], k: int, least: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the segment's k best documents for one query, highest first, ties by id.

    `terms` are (weight, term) by falling weight, that is rarest first. Documents that can't reach
    the score `least` may be left out. `scores` is a row of zeros, one for each document, and is zero again afterwards.
    """
    held = [(weight, segment.terms[t]) for weight, t in terms if weight and t in segment.terms]
    bounds = [weight * int(segment.top_gains[at]) for weight, at in held]
    left, done, limited = sum(bounds), 0, False
    for (weight, at), bound in zip(held, bounds, strict=True):
        places, gains = (x[segment.starts[at] : segment.starts[at + 1]] for x in (segment.places, segment.gains))
        if not limited:
            # The k-th partial score can't exceed `done`, so it is only looked up where it may matter.
            kth = int(np.partition(scores, -k)[-k]) if done > left and len(scores) >= k else 0
            limited = max(kth, least) > left
        if limited:
            survives = scores[places] > 0
            places, gains = places[survives], gains[survives]
        scores[places] += weight * gains
        left, done = left - bound, done + bound
    seen = np.flatnonzero(scores)
    if len(seen) > k:
        seen = seen[scores[seen] >= np.partition(scores[seen], -k)[-k]]
    seen = seen[np.lexsort((segment.ids[seen], -scores[seen]))][:k]
    best = segment.ids[seen], scores[seen]
    scores[:] = 0
    return best


def _answers(segments: DataFrame, items: list[tuple[int | None, list[int]]], weights: dict[int, int], totals: tuple[int, int], k: int) -> DataFrame:
    """Each item's best k documents of every group of segments, as (item, doc_id, score)."""
    asked = [sorted(((weights.get(t, 0), t) for t in terms), reverse=True) for _, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]  # (-score, doc_id) of what earlier segments hold
        for batch in batches:
            for at in range(batch.num_rows):
                segment = _opened(batch.slice(at, 1).to_pylist()[0], *totals)
                scores = np.zeros(len(segment.ids), np.int64)
                for n, terms in enumerate(asked):
                    least = -best[n][-1][0] if len(best[n]) == k else 0
                    ids, found = best_in_segment(segment, terms, k, least, scores)
                    best[n] = sorted(best[n] + list(zip((-found).tolist(), ids.tolist(), strict=True)))[:k]
        rows = [(n, doc_id, -score) for n, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])

    return segments.select("terms", "found_in", "ids", "lengths", "places", "counts").mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    A document's score sums, over the query's distinct terms, the term's weight
    floor(1000 ln((2N + 2) / (2df + 1))) times a part that grows with the term's count in the document
    and falls with the document's length, all in whole numbers. Only scores above 0 count; equal ones
    are ranked by doc_id. The result is exact, however the documents are partitioned.

    Null and empty texts have no terms. Documents without a doc_id are left out, as no answer could
    name them; repeated rows are documents of their own. Queries that share an item_id are one, with
    the terms of all of them. Without documents or queries the result is empty. Queries are answered in
    blocks of QUERY_BYTES of text, each over the whole index of its terms.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(row.item_id, set()).update(terms_of(bytes(row.text)))
        vocabulary = {term: at for at, term in enumerate(sorted(set().union(*asked.values())))}
        if not vocabulary:
            continue
        segments = written(_index(docs, vocabulary))
        n_docs, n_terms = segments.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_terms:
            continue
        held = segments.select(F.explode(F.arrays_zip("terms", "found_in")).alias("x")).groupBy("x.terms").agg(F.sum("x.found_in").alias("df")).collect()
        weights = {r.terms: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1))) for r in held}
        items = [(item, [vocabulary[t] for t in terms]) for item, terms in asked.items()]
        found = _answers(segments, items, weights, (n_docs, n_terms), k)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], "item long, item_id long")
        best = found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")  # QUERY_BYTES bounds the items
        out = out.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return out

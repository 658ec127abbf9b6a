"""Katz back-off bigram model of all training documents, and the score it gives every document.

Documents are encoded once, in chunks of token numbers with a dictionary of their own. Tables of
word counts and of word pairs are spread over buckets by a hash of the word or the pair's first
word, and chunks exchange packed columns with the buckets, so nothing holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.number_columns import packed, unpacked
from lotledger.llm.storage import written
from lotledger.llm.text_hashes import U64, byte_blocks, mixed, word_hashes

END = U64(0x5851F42D4C957F2D)  # ends every document, and stands before its first word
DISCOUNTED = 5  # counts up to this one are discounted
CHUNK_BYTES = 12 << 20
BUCKET_BYTES = 12 << 20
PARTS = 64  # parts that the successors of a very frequent word are dealt out to
FREQUENT = 500_000  # occurrences from which a word is very frequent; this decides where its pairs lie, not what they score
ADDED = 0.1


def good_turing(counts: np.ndarray) -> np.ndarray:
    """Discount factor of each count from 0 to DISCOUNTED, given how many events occur that often (index 1 to DISCOUNTED + 1).

    Katz's choice: d(r) = (r*/r - a) / (1 - a) with r* = (r+1) n(r+1)/n(r) and a = (k+1) n(k+1)/n(1).
    Where so few events leave a factor outside (0, 1), half an occurrence is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(counts[1 : DISCOUNTED + 2].astype(float), 1e-9)
    a = (DISCOUNTED + 1) * n[-1] / n[0]
    d = ((r + 1) * n[1:] / n[:-1] / r - a) / (1 - a) if a != 1 else np.zeros(len(r))
    return np.append(1.0, np.where((d > 0.01) & (d < 1), d, (r - 0.5) / r))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents: token numbers, the number of tokens of each document, and the words that the numbers stand for."""
    for batch in batches:
        ids, trains = batch.column("doc_id"), batch.column("trains").to_numpy(zero_copy_only=False)
        for row, data, offsets in byte_blocks(batch.column("text"), CHUNK_BYTES):
            docs, lengths, tokens = len(offsets) - 1, [], []
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), docs, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
            for _, part, own in byte_blocks(texts):
                hashes, firsts = word_hashes(part, own)
                lengths.append(np.diff(firsts) + 1)
                tokens.append(np.insert(hashes, firsts[1:], END))
            lengths, tokens = np.concatenate(lengths), np.concatenate(tokens)
            words, numbers = np.unique(tokens, return_inverse=True)
            learned = np.bincount(numbers[np.repeat(trains[row : row + docs], lengths)], minlength=len(words))
            rank = np.empty_like(numbers)
            rank[_by_frequency(learned)] = np.arange(len(words))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids.slice(row, docs).to_pylist()], pa.list_(pa.int64())), pa.array([trains[row : row + docs].tolist()], pa.list_(pa.bool_())),
                pa.array([lengths.tolist()], pa.list_(pa.int64())), pa.array([len(words)], pa.int64()),
                *(pa.array([packed(x)], pa.binary()) for x in (rank[numbers].astype(np.uint32), words, learned.astype(np.uint32))),
            ], ["doc_ids", "trains", "lengths", "n_words", "tokens", "words", "learned"])


def _by_frequency(learned: np.ndarray) -> np.ndarray:
    """A chunk's words from the most frequent one on: numbered in this order, tokens take little room."""
    return np.argsort(-learned.astype(np.int64), kind="stable")


CHUNK = "doc_ids array<long>, trains array<boolean>, lengths array<long>, n_words long, tokens binary, words binary, learned binary"


def _bucket_of(words: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(words) % U64(buckets)).astype(np.int64)


def _part_of(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The part of the vocabulary that a word belongs to; unknown words are all in part 0."""
    return np.where(counts > 0, (words >> U64(40)) % U64(PARTS), 0).astype(np.int64)


def _ask_counts(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, learned = unpacked(row["words"], U64, row["n_words"]), unpacked(row["learned"], np.uint32, row["n_words"])
                bucket = _bucket_of(words, buckets)
                for b in np.unique(bucket).tolist():
                    own = bucket == b
                    yield pa.RecordBatch.from_pydict({"bucket": [b], "chunk": [row["chunk"]], "n": [int(own.sum())], "words": [packed(words[own])], "learned": [packed(learned[own])]}, COUNTS)

    return ask


COUNTS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("n", pa.int64()), ("words", pa.binary()), ("learned", pa.binary())])


def _count_words(table: pa.Table) -> pa.Table:
    """Answer each chunk with the corpus counts of its words; the first answer also carries the bucket's totals."""
    rows = table.to_pylist()
    words = np.concatenate([unpacked(r["words"], U64, r["n"]) for r in rows])
    learned = np.concatenate([unpacked(r["learned"], np.uint32, r["n"]) for r in rows])
    distinct, number = np.unique(words, return_inverse=True)
    counts = np.bincount(number, learned, len(distinct)).astype(np.int64)
    often = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    # Occurrences of the words of every low count, and of all others together.
    mass = np.bincount(np.minimum(counts, DISCOUNTED + 1), counts, DISCOUNTED + 2).astype(np.int64)
    ends = np.cumsum([r["n"] for r in rows])
    return pa.table({
        "chunk": pa.array([r["chunk"] for r in rows], pa.int64()), "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
        "n": pa.array([r["n"] for r in rows], pa.int64()),
        "counts": pa.array([packed(counts[number[e - r["n"] : e]]) for r, e in zip(rows, ends.tolist(), strict=True)], pa.binary()),
        "often": pa.array([often.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64())),
        "mass": pa.array([mass.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64())),
    })


class Unigrams:
    """Word probabilities from counts: discounted if low, with what that leaves for the one class of unknown words."""

    def __init__(self, often: np.ndarray, mass: np.ndarray) -> None:
        self.total, self.known = int(mass.sum()), int(often[1:].sum())
        self.discounts = good_turing(often)
        kept = np.append(self.discounts, 1.0)
        left = self.total - float((mass * kept).sum())
        self.scale = self.total + (left <= 0)  # without any low count, one more occurrence makes room
        self.unknown = max(left, 1.0 if left <= 0 else 0.0) / max(self.scale, 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        kept = np.where(counts <= DISCOUNTED, self.discounts[np.minimum(counts, DISCOUNTED)], 1.0)
        return np.where(counts > 0, kept * counts / max(self.scale, 1), self.unknown)


PAIRS = "bucket int, chunk long, n long, n_tokens long, n_seconds long, first binary, second binary, first_count binary, seconds binary, second_counts binary, learned binary, times binary, docs binary, doc_ids array<long>, n_of array<long>, known array<long>, base array<double>"
PAIR_KINDS = {"first": U64, "second": np.uint32, "first_count": np.int64, "learned": np.uint32, "times": np.uint32}  # second: a number in the bucket's list of second words


def _ask_pairs(buckets: int, unigrams: Unigrams, frequent: int):
    """With the counts of its words, a chunk scores the base model and sends its distinct word pairs to their buckets."""

    def ask(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in PAIRS.split(", ")]
        out: list[dict] = []
        for row in chunks.to_pylist():
            words = unpacked(row["words"], U64, row["n_words"])
            tokens = _by_frequency(unpacked(row["learned"], np.uint32, len(words)))[unpacked(row["tokens"], np.uint32, sum(row["lengths"]))]
            counts, word_bucket = np.zeros(len(words), np.int64), _bucket_of(words, buckets)
            for answer in answers.to_pylist():
                counts[word_bucket == answer["bucket"]] = unpacked(answer["counts"], np.int64, answer["n"])
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            base = np.log10((counts + ADDED) / (unigrams.total + ADDED * (unigrams.known + 1)))
            sums = lambda x: np.add.reduceat(x, ends - lengths).tolist()
            out.append({"bucket": int(word_bucket[0]), "chunk": row["chunk"], "n": 0, "n_tokens": 0, "doc_ids": row["doc_ids"], "n_of": row["lengths"], "known": sums((counts[tokens] > 0).astype(np.int64)), "base": sums(base[tokens])})
            before = np.empty_like(tokens)
            before[1:] = tokens[:-1]
            before[ends - lengths] = np.searchsorted(words, END)
            doc = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            # A very frequent first word is taken apart by the second one.
            part = _part_of(words, counts)
            where = word_bucket[before]
            hot = counts[before] > frequent
            where[hot] = (where[hot] + part[tokens[hot]]) % buckets
            order = np.lexsort((before * len(words) + tokens, where))
            before, after, doc, where = before[order], tokens[order], doc[order], where[order]
            firsts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1])))
            times = np.diff(np.append(firsts, len(order)))
            trains = np.array(row["trains"])[doc]
            learned = np.add.reduceat(trains.astype(np.int64), firsts)
            h, w, place = before[firsts], after[firsts], where[firsts]
            cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            token_cuts = np.append(firsts[cuts], len(order))
            for at, (a, b) in enumerate(zip(cuts.tolist(), np.append(cuts[1:], len(place)).tolist(), strict=True)):
                seconds, second = np.unique(w[a:b], return_inverse=True)
                columns = {"first": np.diff(words[h[a:b]], prepend=U64(0)), "second": second, "first_count": counts[h[a:b]], "learned": learned[a:b], "times": times[a:b]}
                small = {k: packed(v.astype(PAIR_KINDS[k])) for k, v in columns.items()}
                # Words are sorted, so the gaps between them are smaller numbers. 48 bits tell the words after one word apart.
                small |= {"n_seconds": len(seconds), "seconds": packed(np.diff(words[seconds] >> U64(16), prepend=U64(0))), "second_counts": packed(counts[seconds])}
                out.append({"bucket": int(place[a]), "chunk": row["chunk"], "n": b - a, "n_tokens": int(token_cuts[at + 1] - token_cuts[at]), "docs": packed(doc[token_cuts[at] : token_cuts[at + 1]]), **small})
        return pa.Table.from_pylist([{k: r.get(k) for k in names} for r in out], PAIR_SCHEMA)

    return ask


PAIR_SCHEMA = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}[k]) for n, k in (x.split() for x in PAIRS.split(", "))])


class Successors(NamedTuple):
    """What is known of the words after some first words: all of it, or what one bucket holds."""

    few: np.ndarray  # (first words x DISCOUNTED) successors seen once, twice and so on
    total: np.ndarray  # occurrences of all successors
    lower: np.ndarray  # summed word probability of the successors seen


def successors(heads: np.ndarray, pair_count: np.ndarray, second_probability: np.ndarray) -> Successors:
    """Sums over distinct pairs sorted by first word; `heads` is where each first word begins."""
    few = [np.add.reduceat((pair_count == r).astype(np.int64), heads) for r in range(1, DISCOUNTED + 1)]
    return Successors(np.array(few).T, np.add.reduceat(pair_count, heads), np.add.reduceat(np.where(pair_count > 0, second_probability, 0.0), heads))


def back_off(after: Successors, discounts: np.ndarray) -> np.ndarray:
    """Katz's weight of each first word: times its own probability, a successor not seen in training gets its share.

    These successors share what the discounts leave, so the probabilities after each word sum to 1.
    Where nothing was discounted, one more occurrence makes room.
    """
    left = after.few @ (np.arange(1, DISCOUNTED + 1) * (1 - discounts[1:]))
    more = after.few.sum(1) == 0
    return (left + more) / (after.total + more) / np.maximum(1 - after.lower, 1e-12)


def _count_pairs(unigrams: Unigrams, frequent: int):
    """Add up a bucket's pairs, and score all but what depends on other buckets.

    That is the discounts, the back-off weights and, for a very frequent first word, whether any of
    its successors was discounted. For these, documents name the first words concerned.
    """

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [{k: r[k] for k in ("chunk", "doc_ids", "n_of", "known", "base")} for r in rows if r["doc_ids"] is not None]
        rows = [r for r in rows if r["doc_ids"] is None]
        if rows:
            read = {k: np.concatenate([unpacked(r[k], kind, r["n"]) for r in rows]) for k, kind in PAIR_KINDS.items() if k not in ("first", "second")}
            read["first"] = np.concatenate([np.cumsum(unpacked(r["first"], U64, r["n"])) for r in rows])
            places = [unpacked(r["second"], np.uint32, r["n"]) for r in rows]
            read["second"] = np.concatenate([np.cumsum(unpacked(r["seconds"], U64, r["n_seconds"]))[at] for r, at in zip(rows, places, strict=True)])
            read["second_count"] = np.concatenate([unpacked(r["second_counts"], np.int64, r["n_seconds"])[at] for r, at in zip(rows, places, strict=True)])
            order = np.lexsort((read["second"], read["first"]))
            new = np.flatnonzero(np.append(True, (np.diff(read["first"][order]) != 0) | (np.diff(read["second"][order]) != 0)))
            one = order[new]
            first, counts = read["first"][one], np.add.reduceat(read["learned"][order].astype(np.int64), new)
            heads = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
            number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(first))))
            lower = unigrams.probability(read["second_count"][one])
            after = successors(heads, counts, lower)
            apart = read["first_count"][one[heads]] > frequent
            none_low = after.few.sum(1) == 0
            # All occurrences of a very frequent word are followed by a word, so its count is their total.
            total = np.where(apart, read["first_count"][one[heads]], after.total + none_low)
            seen = counts > 0
            value = np.log10(np.where(seen, counts / np.maximum(total[number], 1), np.maximum(lower, 1e-300)))
            spread = lambda x: _spread(x, order, new)
            each, low, head = spread(value), spread(np.where(counts <= DISCOUNTED, counts, 0)), spread(number)
            waits = spread(np.where(seen, 2 * (apart & none_low)[number], 1))
            at = 0
            for r in rows:
                own, times = slice(at, at + r["n"]), _of_tokens(read["times"][at : at + r["n"]])
                docs = unpacked(r["docs"], np.uint32, r["n_tokens"]).astype(np.int64)
                size = int(docs.max()) + 1
                lows = np.bincount(docs * (DISCOUNTED + 1) + times(low[own]), minlength=size * (DISCOUNTED + 1))
                kind = times(waits[own])
                open_ = kind > 0
                asked, which = np.unique(times(head[own])[open_], return_inverse=True)
                out.append({
                    "chunk": r["chunk"], "size": size, "n_open": int(open_.sum()), "n_heads": len(asked),
                    "sums": packed(np.bincount(docs, times(each[own]), size)), "lows": packed(lows.astype(np.uint32)),
                    "open_docs": packed(docs[open_].astype(np.uint32)), "open_heads": packed(which.astype(np.uint32)), "open_kinds": packed(kind[open_].astype(np.uint8)),
                    "apart": packed(np.where(apart, first[heads], U64(0))[asked]), "few": packed(after.few[asked].astype(np.uint32).ravel()),
                    "total": packed(after.total[asked]), "lower": packed(after.lower[asked]),
                })
                at += r["n"]
            out[-1]["often"] = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist()
            out[-1]["frequent"] = [
                {"word": w, "few": f, "total": t, "lower": p}
                for w, f, t, p in zip(first[heads][apart].view(np.int64).tolist(), after.few[apart].tolist(), after.total[apart].tolist(), after.lower[apart].tolist(), strict=True)
            ]
        return pa.Table.from_pylist([{k: r.get(k) for k in COUNTED.names} for r in out], COUNTED)

    return count


def _spread(x: np.ndarray, order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Values of distinct pairs, given back to all rows of `order` that hold them."""
    out = np.empty(len(order), x.dtype)
    out[order] = np.repeat(x, np.diff(np.append(new, len(order))))
    return out


def _of_tokens(times: np.ndarray):
    return lambda x: np.repeat(x, times)


_FREQUENT = "array<struct<word: bigint, few: array<bigint>, total: bigint, lower: double>>"
_BINARY = ("sums", "lows", "open_docs", "open_heads", "open_kinds", "apart", "few", "total", "lower")
COUNTED = pa.schema([
    *((k, pa.int64()) for k in ("chunk", "size", "n_open", "n_heads")), *((k, pa.binary()) for k in _BINARY),
    *((k, pa.list_(pa.int64())) for k in ("doc_ids", "n_of", "known", "often")), ("base", pa.list_(pa.float64())),
    ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("few", pa.list_(pa.int64())), ("total", pa.int64()), ("lower", pa.float64())]))),
])
COUNTED_DDL = ", ".join([
    *(f"{k} long" for k in ("chunk", "size", "n_open", "n_heads")), *(f"{k} binary" for k in _BINARY),
    *(f"{k} array<long>" for k in ("doc_ids", "n_of", "known", "often")), "base array<double>", f"frequent {_FREQUENT}",
])


def _finish(discounts: np.ndarray, words: np.ndarray, whole: Successors):
    """Scores of a chunk's documents, given the discounts and all successors of the very frequent `words`, which are sorted."""

    def finish(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs = next(r for r in rows if r["doc_ids"] is not None)
        score = np.zeros(len(docs["doc_ids"]))
        for r in rows:
            if r["doc_ids"] is not None:
                continue
            n, heads = r["size"], r["n_heads"]
            lows = unpacked(r["lows"], np.uint32, n * (DISCOUNTED + 1)).reshape(n, -1)
            score[:n] += unpacked(r["sums"], np.float64, n) + lows @ np.log10(discounts)
            if heads:
                few = unpacked(r["few"], np.uint32, heads * DISCOUNTED).reshape(heads, -1).astype(np.int64)
                after = Successors(few, unpacked(r["total"], np.int64, heads), unpacked(r["lower"], np.float64, heads))
                apart = unpacked(r["apart"], U64, heads)
                split = np.flatnonzero(apart)
                at = np.searchsorted(words, apart[split])
                for own, full in zip(after, whole, strict=True):
                    own[split] = full[at]
                more = after.few.sum(1) == 0
                weights = np.array([np.log10(back_off(after, discounts)), np.log10(np.maximum(after.total, 1) / np.maximum(after.total + more, 1))])
                kinds, which = unpacked(r["open_kinds"], np.uint8, r["n_open"]), unpacked(r["open_heads"], np.uint32, r["n_open"])
                score[:n] += np.bincount(unpacked(r["open_docs"], np.uint32, r["n_open"]), weights[kinds - 1, which], n)
        return pa.table({"doc_id": pa.array(docs["doc_ids"], pa.int64()), "n_tokens": pa.array(docs["n_of"], pa.int64()), "n_known": pa.array(docs["known"], pa.int64()), "base_score": pa.array(docs["base"], pa.float64()), "score": pa.array(score)})

    return finish


def katz_scores(docs: DataFrame, trains: Column, bucket_bytes: int = BUCKET_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text).

    The model learns from all rows for which `trains` holds. Tokens are the words between ASCII white
    space, A-Z in lower case, and one end; a null text has the end alone. base_score is the text's
    log10 probability under word frequencies with ADDED added to each count, score that under the
    back-off model; words that training hasn't seen count as one unknown word in both. Pairs lie in
    buckets for about `bucket_bytes` of text, those of words with over `frequent` occurrences in
    several; scores don't depend on either, as discounts are taken from the counts of all buckets.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    chunks = written(
        docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains")).mapInArrow(_encode, CHUNK)
        .withColumn("chunk", F.monotonically_increasing_id())
    )
    counts = written(
        chunks.select("chunk", "n_words", "words", "learned").mapInArrow(_ask_counts(buckets), "bucket int, chunk long, n long, words binary, learned binary")
        .groupBy("bucket").applyInArrow(_count_words, "chunk long, bucket int, n long, counts binary, often array<long>, mass array<long>")
    )
    add = lambda c, n: F.array(*(F.coalesce(F.sum(F.col(c)[i]), F.lit(0)) for i in range(n)))
    often, mass = counts.where("often is not null").agg(add("often", DISCOUNTED + 3), add("mass", DISCOUNTED + 2)).first()
    unigrams = Unigrams(np.array(often), np.array(mass))
    pairs = chunks.groupBy("chunk").cogroup(counts.select("chunk", "bucket", "n", "counts").groupBy("chunk")).applyInArrow(_ask_pairs(buckets, unigrams, frequent), PAIRS)
    counted = written(pairs.groupBy("bucket").applyInArrow(_count_pairs(unigrams, frequent), COUNTED_DDL))
    discounts = good_turing(np.array(counted.where("often is not null").agg(add("often", DISCOUNTED + 3)).first()[0]))
    split = counted.select(F.explode("frequent").alias("f")).groupBy("f.word").agg(add("f.few", DISCOUNTED).alias("few"), F.sum("f.total").alias("total"), F.sum("f.lower").alias("lower")).collect()
    split.sort(key=lambda r: r.word % (1 << 64))
    whole = Successors(np.array([r.few for r in split], np.int64).reshape(-1, DISCOUNTED), np.array([r.total for r in split], np.int64), np.array([r.lower for r in split], float))
    words = np.array([r.word for r in split], np.int64).view(U64)
    scored = counted.drop("often", "frequent").groupBy("chunk").applyInArrow(
        _finish(discounts, words, whole), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(unigrams.total).cast("long").alias("train_tokens"), "base_score", "score")

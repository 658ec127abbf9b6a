"""Best-two-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.numbering import numbered
from lotledger.llm.storage import written

CACHED_WORDS = 600_000  # the cache of a worker is emptied beyond that
SPECIAL = b"\xff"  # no UTF-8 text holds this byte
_tokenizers: dict[str, tuple] = {}


def _word_ids(path: str):
    """A tokenizer, which ids end a word, a pattern of special tokens, their ids, and the ids of words that this worker has seen."""
    if path not in _tokenizers:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {t.content: n for n, t in tokenizer.get_added_tokens_decoder().items() if t.special}
        tokenizer.encode_special_tokens = True  # _words has taken them out, so what is left of them is ordinary text
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        ends = np.zeros(tokenizer.get_vocab_size(), bool)
        ends[[n for token, n in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        pattern = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        _tokenizers[path] = (tokenizer, ends, pattern, {SPECIAL + t.encode(): array("I", [n]).tobytes() for t, n in special.items()}, {})
    return _tokenizers[path]


def _words(text: str, special: re.Pattern[str]) -> list[bytes]:
    """The text's words in small letters; special tokens, which count only as written, stand alone behind SPECIAL."""
    if not special.search(text):
        return text.encode().lower().split()
    words = []
    for at, part in enumerate(special.split(text)):
        words += [SPECIAL + part.encode()] if at % 2 else part.encode().lower().split()
    return words


def _stem(word: bytes) -> bytes:
    """The word without a full stop or comma after its last letter, which is a token of its own."""
    return word[:-1] if word[-1:] in (b".", b",") and word[-2:-1].isalpha() else word


def _encode_words(tokenizer, ends: np.ndarray, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.

    Words of letters are encoded as one text, which is cut behind each id that ends a word. If that
    doesn't give one part a word, as with letters that the tokenizer takes apart, each is encoded alone.
    """
    letters = [w for w in words if w.isalpha()]
    ids = np.array(tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
    cuts = [0, *(4 * np.flatnonzero(ends[ids]) + 4).tolist()] if len(ids) else [0]
    if len(cuts) == len(letters) + 1:
        whole = ids.tobytes()
        yield from zip(letters, (whole[a:b] for a, b in pairwise(cuts)), strict=True)
        words = [w for w in words if not w.isalpha()]
    for word, found in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
        yield word, array("I", found.ids).tobytes()


def encode_texts(texts: list[str], path: str) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers.

    The tokenizer drops case and white space and never joins what white space separates, so a
    text's ids are those of its words one after another, and a word is encoded once for many texts.
    """
    tokenizer, ends, special, special_ids, known = _word_ids(path)
    split = [_words(t, special) for t in texts]
    if len(known) > CACHED_WORDS:
        known.clear()
    known.update(special_ids)
    new = set(chain.from_iterable(split)).difference(known)
    stems = [w for w in {*map(_stem, new), b".", b","} if w not in known]
    for at in range(0, len(stems), 1_000):
        for stem, ids in _encode_words(tokenizer, ends, [w.decode() for w in stems[at : at + 1_000]]):
            known[stem.encode()] = ids
    for word in new:
        if word not in known:
            known[word] = known[_stem(word)] + known[word[-1:]]
    return [b"".join(map(known.__getitem__, words)) for words in split]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenize (doc_id, text) and cut what is longer than `capacity`.

    Returns doc_id, piece, start, length, ids_crc32 and, if `keep_ids`, ids (binary, little-endian
    unsigned 32-bit). Each document ends with `end_id`, so a null or empty text is one piece of one id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = [x.split()[0] for x in schema.split(", ")]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode_texts(texts, tokenizer_path), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own), own)[: len(names)])
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Bins for `counts` documents of each length: (lengths in the bin, number of such bins).

    A bin is filled with the longest document that fits, again and again. If a gap is left, the
    smallest document in it makes room for the two unpacked ones that fill the room best. As many
    equal bins as the counts allow are made at once, so the work depends on the number of lengths
    and not on that of documents.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if any(n < 1 or n > capacity for n in left):
        raise ValueError("lengths must lie between 1 and the capacity")
    lengths, bins = sorted(left), []

    def longest(most: int, used: dict[int, int]) -> int:
        at = bisect.bisect_right(lengths, most) - 1
        while at >= 0 and left[lengths[at]] <= used.get(lengths[at], 0):
            at -= 1
        return lengths[at] if at >= 0 else 0

    while lengths:
        own: list[int] = []
        used: dict[int, int] = {}
        gap = capacity
        while gap and (n := longest(gap, used)):
            own.append(n)
            used[n] = used.get(n, 0) + 1
            gap -= n
        if gap:
            least = min(own)
            used[least] -= 1
            room, best, pair = gap + least, least, None
            for a in reversed(lengths[: bisect.bisect_right(lengths, room - 1)]):
                if best == room or 2 * a <= best:
                    break
                if left[a] > used.get(a, 0):
                    used[a] = used.get(a, 0) + 1
                    b = longest(min(a, room - a), used)
                    used[a] -= 1
                    if b and a + b > best:
                        best, pair = a + b, (a, b)
            own.remove(least)
            for n in pair or (least,):
                own.append(n)
                used[n] = used.get(n, 0) + 1
        times = min(left[n] // k for n, k in used.items() if k)
        bins.append((own, times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
                lengths.pop(bisect.bisect_left(lengths, n))
    return bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of 1 to `capacity`.

    Only the number of rows of each length goes to the driver, at most `capacity` numbers. What
    comes back has a row for each place of each kind of bin; its size depends on `capacity` alone,
    so it is broadcast. `pieces` is read several times: hand over a written table.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    taken: dict[int, int] = {}
    places, sequence = [], 0
    for lengths, times in best_two_fit(counts, capacity):
        offset = 0
        for n in lengths:
            places.append((n, taken.get(n, 0), times, sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    plan = spark.createDataFrame(places, "length long, first long, times long, sequence long, offset long")
    ranked = numbered(pieces, ["length"], F.xxhash64(*[c for c in pieces.columns if c != "ids"]), "_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("_rank >= first and _rank < first + times")
        .withColumn("sequence_id", F.col("sequence") + F.col("_rank") - F.col("first"))
        .drop("_rank", "first", "times", "sequence")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, doc_ids, ids): packed pieces with `ids` joined in the order of their offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack (doc_id, text); one row a piece, with its place and without its ids.

    Repeated rows are packed one by one. An empty table gives an empty result.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity, keep_ids=False))
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

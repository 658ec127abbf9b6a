"""Phrases whose words stand together more often than their parts would meet by chance.

Words, pairs of frequent words, then longer phrases of frequent pairs go through Misra-Gries summaries
of hashed n-grams, one for each hash partition: as a summary holds more entries than its partition's
occurrences divided by the threshold, no frequent n-gram can fall out. What survives is marked in a
table of bits. A last pass counts the marked phrases exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.number_columns import packed, unpacked
from lotledger.llm.storage import written
from lotledger.llm.text_hashes import U64, byte_blocks, lowered, mixed, span_hashes, word_spans

LEAST = 100  # occurrences from which a phrase is a candidate
LONGEST = 5
TOP = 2_000
EVENTS = 3_000_000  # hashed n-grams that a task sorts at a time
PARTITION_BYTES = 16 << 20  # text for each hash partition of the summaries
KEY_BITS = 40  # of a hash, in the summaries: two n-grams with the same bits count as one there, which can only let more survive
MARK_BITS = 27  # the table of survivors has 2^27 bits; a fuller table lets more rare phrases into the exact count, no fewer frequent ones
HELD_PHRASES = 250_000  # different phrases that a task counts before it sends them
HELD_BYTES = 1 << 28
RANKED_PARTS = 64  # of each language, whose first phrases are found side by side

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
_BREAKS = _PIECE_ENDS.copy()
_BREAKS[list(b" \t")] = True


class Words(NamedTuple):
    """The words of some texts: only words with the same piece number stand in a row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray

    def where(self, kept: np.ndarray) -> Words:
        """Without the other words, across which no phrase may reach."""
        pieces = self.pieces + np.cumsum(~kept)
        return Words(self.data, self.starts[kept], self.ends[kept], self.hashes[kept], pieces[kept], self.texts[kept])


def words_of(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> Words:
    """The words of texts, A-Z lower-cased and hashed together with each text's seed."""
    data = lowered(data)
    starts, ends = word_spans(data, offsets, _BREAKS)
    texts = np.searchsorted(offsets, starts, "right") - 1
    pieces = np.cumsum(_PIECE_ENDS[data])[starts] + texts if len(data) else starts
    return Words(data, starts, ends, mixed(span_hashes(data, starts, ends) + seeds[texts]), pieces, texts)


_FACTORS = mixed(np.arange(1, LONGEST + 1, dtype=U64)) | U64(1)


def phrases_of(words: Words, shortest: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, first word, hash) of all phrases of `shortest` to `longest` words."""
    joined = words.hashes * _FACTORS[0]
    for n in range(2, longest + 1):
        joined = joined[: max(0, len(words.hashes) - n + 1)] + words.hashes[n - 1 :] * _FACTORS[n - 1]
        if n >= shortest:
            whole = np.flatnonzero(words.pieces[: len(joined)] == words.pieces[n - 1 :]) if len(joined) else np.empty(0, np.int64)
            yield n, whole, mixed(joined[whole] + U64(n))


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of stretches of texts, and the language of each text."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        seeds = {lang: _seed(lang) for lang in set(langs)}
        for row, data, offsets in byte_blocks(batch.column("text"), 1 << 18):
            own = langs[row : row + len(offsets) - 1]
            yield words_of(data, offsets, np.array([seeds[lang] for lang in own], U64)), own


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table of bits holds each hash."""
    at = hashes >> U64(64 - MARK_BITS)
    return (marks[(at >> U64(3)).astype(np.int64)] >> (at & U64(7)).astype(np.uint8)) & 1 == 1


def in_marked_pairs(words: Words, marks: np.ndarray) -> Words:
    """The words, cut into pieces between any two that are no marked pair."""
    linked = np.zeros(len(words.hashes), bool)
    for _, first, hashes in phrases_of(words, 2, 2):
        linked[first[marked(marks, hashes)]] = True
    return words._replace(pieces=np.cumsum(np.append(False, ~linked[:-1]))) if len(linked) else words


def distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def trimmed(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A Misra-Gries summary cut to `capacity` entries, and how much each count lost.

    The largest count that finds no room is taken off all of them. Each such unit is taken off more
    than `capacity` occurrences of different keys, so over all cuts no count loses mass / capacity.
    """
    if len(keys) <= capacity:
        return keys, counts, 0
    cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    kept = counts > cut
    return keys[kept], counts[kept] - cut, cut


def _hashes(words: Words, marks: np.ndarray | None, shortest: int, longest: int) -> list[np.ndarray]:
    """Hashes of the n-grams whose parts are all marked: single words, pairs, or the phrases beyond them."""
    if marks is None:
        return [words.hashes]
    words = words.where(marked(marks, words.hashes))
    if shortest > 2:
        words = in_marked_pairs(words, marks)
    return [hashes for _, _, hashes in phrases_of(words, shortest, longest)]


def _survivors(docs: DataFrame, parts: int, least: int, marks: np.ndarray | None, shortest: int, longest: int) -> np.ndarray:
    """A table of bits with every n-gram of `shortest` to `longest` words that occurs `least` times or more.

    `marks` is the table for shorter ones; single words need none.
    """
    bits = parts.bit_length() - 1

    def sums(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(hashes) >> U64(64 - KEY_BITS), return_counts=True)
        cuts = np.searchsorted(keys >> U64(KEY_BITS - bits), np.arange(parts + 1, dtype=U64)).tolist()
        rows = [(p, b - a, int(counts[a:b].sum()), packed(np.diff(keys[a:b], prepend=U64(0))), packed(counts[a:b].astype(np.uint32))) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "n", "mass", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for words, _ in _texts(batches):
            new = _hashes(words, marks, shortest, longest)
            held += new
            n += sum(map(len, new))
            if n >= EVENTS:
                yield from sums(held)
                held, n = [], 0
        if n:
            yield from sums(held)

    def merge(table: pa.Table) -> pa.Table:
        capacity = sum(table.column("mass").to_pylist()) // least + 1
        keys, counts, lost = np.empty(0, U64), np.empty(0, np.int64), 0
        more, n = [], 0
        for i, batch in enumerate(rows := table.to_batches(1), 1):
            row = batch.to_pylist()[0]
            more.append((np.cumsum(unpacked(row["keys"], U64, row["n"])), unpacked(row["counts"], np.uint32, row["n"]).astype(np.int64)))
            n += row["n"]
            if n >= min(4 * capacity, EVENTS) or i == len(rows):  # sorting more at a time than the summary holds keeps the work in proportion
                added = [np.concatenate(x) for x in zip((keys, counts), *more, strict=True)]
                keys, counts, cut = trimmed(*distinct(*added), capacity)
                lost += cut
                more, n = [], 0
        part, size = table.column("part")[0].as_py(), (1 << MARK_BITS) // parts
        found = np.zeros(size, bool)
        found[(keys[counts + lost >= least] >> U64(KEY_BITS - MARK_BITS)).astype(np.int64) - part * size] = True
        return pa.table({"part": [part], "bits": [pa.compress(np.packbits(found, bitorder="little").tobytes(), "zstd", asbytes=True)]})

    summaries = docs.mapInArrow(summarise, "part long, n long, mass long, keys binary, counts binary")
    size = (1 << MARK_BITS) // 8 // parts
    out = np.zeros(parts * size, np.uint8)
    # All tables together have 2^MARK_BITS bits, however much text there is. One job merges them side by side.
    for row in summaries.groupBy("part").applyInArrow(merge, "part long, bits binary").collect():
        out[row.part * size : (row.part + 1) * size] = np.frombuffer(pa.decompress(bytes(row.bits), size, "zstd"), np.uint8)
    return out if marks is None else out | marks


class Phrases(NamedTuple):
    """Phrases with the number of their language and how often they occur. Keys are hashes of both."""

    keys: np.ndarray
    langs: np.ndarray
    counts: np.ndarray
    texts: pa.LargeBinaryArray


def added_up(held: list[Phrases]) -> Phrases:
    """Each phrase once, with all its occurrences."""
    keys, one, back = np.unique(np.concatenate([x.keys for x in held]), return_index=True, return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, back, np.concatenate([x.counts for x in held]))
    return Phrases(keys, np.concatenate([x.langs for x in held])[one], counts, pa.concat_arrays([x.texts for x in held]).take(pa.array(one)))


def all_words(words: Words, langs: np.ndarray, names: list[str]) -> Phrases:
    """How many words each language has, under the phrase ''."""
    counts = np.bincount(langs[words.texts], minlength=len(names)).astype(np.int64)
    found = np.flatnonzero(counts)
    keys = np.array([_seed(names[lang]) for lang in found], U64)
    return Phrases(keys, found, counts[found], pa.array([b""] * len(found), pa.large_binary()))


def marked_phrases(words: Words, langs: np.ndarray, marks: np.ndarray, longest: int) -> Phrases:
    """The marked words, and phrases of marked words, with one space between words."""
    words = in_marked_pairs(words.where(marked(marks, words.hashes)), marks)
    found = []
    for n, first, hashes in [(1, np.arange(len(words.hashes)), words.hashes), *phrases_of(words, 2, longest)]:
        known = marked(marks, hashes)
        keys, one, counts = np.unique(hashes[known], return_index=True, return_counts=True)
        found.append((keys, first[known][one], counts, np.full(len(keys), n)))
    keys, first, counts, n_words = (np.concatenate(x) for x in zip(*found, strict=True))
    # With a single space after each word, a phrase is one stretch of the text.
    ends = np.cumsum(words.ends - words.starts + 1)
    starts = np.append(0, ends)
    text = np.full(starts[-1], 32, np.uint8)
    inner = np.ones(len(text), bool)
    inner[ends - 1] = False
    text[inner] = words.data[stretches(words.starts, words.ends)]
    a, b = starts[first], ends[first + n_words - 1] - 1
    offsets = np.append(0, np.cumsum(b - a))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(text[stretches(a, b)])])
    return Phrases(keys, langs[words.texts[first]], counts, texts)


def stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions from each start up to its end, one stretch after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _counts(docs: DataFrame, parts: int, least: int, marks: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, f) of the marked words and phrases that occur `least` times or more; the phrase '' counts all words.

    Tasks send their counts packed, a row for each language and hash partition.
    """
    bits = parts.bit_length() - 1
    table = docs.sparkSession.sparkContext.broadcast(marks)  # of fixed size

    def rows(held: Phrases, langs: list[str]) -> Iterator[pa.RecordBatch]:
        order = pc.array_sort_indices(held.texts).to_numpy()  # neighbours share their first words, which compresses well
        groups = held.langs * parts + (held.keys >> U64(64 - bits)).astype(np.int64) if bits else held.langs
        order = order[np.argsort(groups[order], kind="stable")]
        groups, counts, texts = groups[order], held.counts[order], held.texts.take(pa.array(order))
        cuts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            text = pc.binary_join(pa.LargeListArray.from_arrays([0, b - a], texts[a:b]), pa.scalar(b"\n", pa.large_binary()))[0].as_py()
            lang, part = divmod(int(groups[a]), parts)
            columns = [langs[lang]], [part], [b - a], [packed(counts[a:b])], [len(text)], [pa.compress(text, "zstd", asbytes=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "part", "n", "counts", "size", "phrases"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = table.value
        numbers: dict[str, int] = {}  # of languages
        held, n, size = [], 0, 0
        for words, langs in _texts(batches):
            own = np.array([numbers.setdefault(lang, len(numbers)) for lang in langs], np.int64)
            new = [all_words(words, own, list(numbers)), marked_phrases(words, own, marks, longest)]
            held += new
            n += sum(len(x.keys) for x in new)
            size += sum(x.texts.nbytes for x in new)
            if n >= 4 * HELD_PHRASES or size >= HELD_BYTES:
                held = [added_up(held)]
                n, size = len(held[0].keys), held[0].texts.nbytes
                if n >= HELD_PHRASES or 2 * size >= HELD_BYTES:
                    yield from rows(held[0], list(numbers))
                    held, n, size = [], 0, 0
        if n:
            yield from rows(added_up(held), list(numbers))

    def add_up(group: pa.Table) -> pa.Table:
        total, more, n = None, [], 0
        for i, batch in enumerate(sent := group.to_batches(1), 1):
            row = batch.to_pylist()[0]
            text = pa.array([pa.decompress(row["phrases"], row["size"], "zstd", asbytes=True)], pa.large_binary())
            more.append(pa.table({"phrase": pc.split_pattern(text, "\n").flatten(), "f": unpacked(row["counts"], np.int64, row["n"])}))
            n += row["n"]
            if n >= HELD_PHRASES or i == len(sent):
                total = pa.concat_tables([total, *more] if total else more).group_by("phrase").aggregate([("f", "sum")]).rename_columns({"f_sum": "f"})
                more, n = [], 0
        total = total.filter(pc.or_(pc.greater_equal(total["f"], least), pc.equal(pc.binary_length(total["phrase"]), 0)))
        lang = pa.array([group.column("lang")[0].as_py()] * len(total), pa.string())
        return pa.table({"lang": lang, "phrase": total["phrase"].cast(pa.binary()), "f": total["f"]})

    sent = docs.mapInArrow(count, "lang string, part long, n long, counts binary, size long, phrases binary")
    return sent.groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase binary, f long").withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    `docs` has text and lang; a null text is empty, a null lang is 'und'. Texts are cut into pieces at
    . , ; : ! ? and line ends, pieces into words at spaces and tabs, with A-Z in lower case. Candidates
    are phrases of 2 to `longest` words that occur `least` times or more in their language's pieces.
    Cutting one in two gives the score floor(1000 a n / (l r)) from the occurrences of the phrase, of
    all words and of both parts; the cut with the lowest score counts, then the earliest. A candidate
    inside a longer one that occurs as often is dropped.

    Returns lang, rank, phrase, a, l, r, n, score. Phrases with equal score and count are ranked by their
    bytes. Repeated rows count as often as they occur, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << min(MARK_BITS - 3, (size // PARTITION_BYTES).bit_length())
    marks = _survivors(docs, parts, least, None, 1, 1)
    for shortest, most in ((2, 2), (3, longest)):
        if most >= shortest:
            marks = _survivors(docs, parts, least, marks, shortest, min(most, longest))
    counts = written(_counts(docs, parts, least, marks, longest))
    found = counts.where("phrase != ''").withColumn("n_words", F.size(F.split("phrase", " ")))
    phrases = found.where("n_words > 1")

    def part(name: str, count: str) -> DataFrame:
        return found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
        .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .join(F.broadcast(counts.where("phrase = ''").select("lang", F.col("f").alias("n"))), "lang")  # a row for each language
    )
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({wide('f')} * {wide('n')} * 1000) div ({wide('l')} * {wide('r')})")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n", F.col("f").alias("a"))).alias("x"))
    # A phrase occurs at least as often as any longer one around it, so only those one word longer can matter.
    inner = phrases.where("n_words > 2").select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring(phrase, locate(' ', phrase) + 1)"))).alias("phrase"))
    kept = lowest.select("lang", "phrase", "x.*").join(inner.withColumnRenamed("f", "a"), ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part_of).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

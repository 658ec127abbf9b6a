"""Quality rules for texts as a short-circuit cascade: a text that one rule rejects never meets the next.

Each rule's time and rejections are measured on a sample; then the rule that rejects most per second
among the texts still standing comes first, and so on. The order decides the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text_hashes import U64, byte_blocks, mixed, span_hashes, word_spans

SAMPLE = 2_000  # documents on which the rules are measured, about
WINDOW = 8  # words in a row that count as repeated text


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACES, _SYMBOLS, _LINE_ENDS = _table(b" \t\n\v\f\r"), _table(b"#*$%&|<>"), _table(b"\n")
_CAPITALS, _SMALL = _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))
_LETTERS = _CAPITALS | _SMALL | _table(bytes(range(128, 256)))


class Texts:
    """Some texts side by side, with what rules measure; each measure is taken when a rule first asks for it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def only(self, rows: np.ndarray) -> Texts:
        """The texts at `rows`, with nothing measured yet."""
        lengths = np.diff(self.offsets)
        return Texts(self.data[np.repeat(np.isin(np.arange(len(self)), rows), lengths)], np.concatenate([[0], np.cumsum(lengths[rows])]))

    def counted(self, of_bytes: np.ndarray) -> np.ndarray:
        """How many of a text's bytes are marked, by text."""
        return np.diff(np.concatenate([[0], np.cumsum(of_bytes)])[self.offsets])

    def _by_text(self, starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(self.offsets, starts[marks], "right") - 1, minlength=len(self))

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        return word_spans(self.data, self.offsets, _SPACES)

    @cached_property
    def _words(self) -> np.ndarray:
        return span_hashes(self.data, *self._spans)

    @cached_property
    def _text_of_word(self) -> np.ndarray:
        return np.searchsorted(self.offsets, self._spans[0], "right") - 1

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self._text_of_word, minlength=len(self))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: each has one byte that doesn't continue another."""
        return self.counted(~_SPACES[self.data] & (self.data & 0xC0 != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.counted(_SYMBOLS[self.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """(lines with a word, those of them that equal an earlier line), by text."""
        starts, ends = word_spans(self.data, self.offsets, _LINE_ENDS)
        words = np.searchsorted(self._spans[0], ends) - np.searchsorted(self._spans[0], starts)
        starts, ends = starts[words > 0], ends[words > 0]
        text = np.searchsorted(self.offsets, starts, "right") - 1
        _, first = np.unique(mixed(span_hashes(self.data, starts, ends) + text.astype(U64)), return_index=True)
        n = np.bincount(text, minlength=len(self))
        return n, n - np.bincount(text[first], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside stretches of WINDOW words that the text holds more than once."""
        n = max(0, len(self._words) - WINDOW + 1)
        joined = np.zeros(n, U64)
        for at, factor in enumerate(mixed(np.arange(1, WINDOW + 1, dtype=U64)) | U64(1)):
            joined += self._words[at : at + n] * factor
        text = self._text_of_word
        whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :]) if n else np.empty(0, np.int64)
        keys = mixed(mixed(joined[whole]) + text[whole].astype(U64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = whole[order[np.append(same, False) | np.append(False, same)]] if len(whole) else whole
        edges = np.bincount(again, minlength=len(text) + 1) - np.bincount(again + WINDOW, minlength=len(text) + 1)
        return np.bincount(text[np.cumsum(edges)[: len(text)] > 0], minlength=len(self))

    def share_of_words(self, n: np.ndarray) -> np.ndarray:
        return n / np.maximum(self.n_words, 1)


def _symbols(texts: Texts) -> np.ndarray:
    return texts.share_of_words(texts.n_symbols) > 0.1


def _capitals(texts: Texts) -> np.ndarray:
    capitals = texts.counted(_CAPITALS[texts.data])
    return capitals > texts.counted(_SMALL[texts.data])


def _word_length(texts: Texts) -> np.ndarray:
    mean = texts.share_of_words(texts.word_chars)
    return (mean < 2) | (mean > 20)


def _letterless_words(texts: Texts) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_LETTERS[texts.data])])
    starts, ends = texts._spans
    return texts.share_of_words(texts._by_text(starts, letters[starts] == letters[ends])) > 0.3


def _stuttering(texts: Texts) -> np.ndarray:
    words, text = texts._words, texts._text_of_word
    same = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    return texts.share_of_words(np.bincount(text[same], minlength=len(texts))) > 0.2


def _repeated_lines(texts: Texts) -> np.ndarray:
    n, repeated = texts.lines
    return repeated > 0.5 * n


#: Each rule says which texts it rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "over a symbol in ten words": _symbols,
    "more capitals than small letters": _capitals,
    "words under 2 or over 20 characters on average": _word_length,
    "over 30 % of the words without a letter": _letterless_words,
    "over 20 % of the words repeat the one before": _stuttering,
    "over half of the lines repeat an earlier one": _repeated_lines,
}


def fails_base(texts: Texts) -> np.ndarray:
    """Texts with under 20 words, or with over 30 % of them in repeated stretches."""
    return (texts.n_words < 20) | (100 * texts.n_repeat_words > 30 * texts.n_words)


def by_rejections_per_cost(seconds: dict[str, float], rejected: dict[str, np.ndarray]) -> list[str]:
    """The rules in the order that rejects most per second, each judged on what the ones before it let pass."""
    order, left = [], np.ones(len(next(iter(rejected.values()), [])), bool)
    while len(order) < len(rejected):
        best = max((r for r in rejected if r not in order), key=lambda r: ((rejected[r] & left).sum() / max(seconds[r], 1e-9), -seconds[r]))
        order.append(best)
        left &= ~rejected[best]
    return order


def _measured_order(docs: DataFrame, rules: dict[str, Callable[[Texts], np.ndarray]]) -> list[str]:
    """The order of `rules` for these documents, from about SAMPLE of them."""
    names = list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_blocks(batch.column("text")):
                texts = Texts(data, offsets)
                standing = np.flatnonzero(~fails_base(texts))
                spent, rejected = [], []
                for name in names:
                    alone = texts.only(standing)
                    start = time.perf_counter()
                    rejected.append(rules[name](alone).tolist())
                    spent.append(time.perf_counter() - start)
                yield pa.RecordBatch.from_arrays([pa.array([spent]), pa.array([rejected], pa.list_(pa.list_(pa.bool_())))], ["spent", "rejected"])

    sample = docs.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1)
    rows = sample.select("text").mapInArrow(measure, "spent array<double>, rejected array<array<boolean>>").collect()
    seconds = {name: sum(r.spent[i] for r in rows) for i, name in enumerate(names)}
    return by_rejections_per_cost(seconds, {name: np.array([x for r in rows for x in r.rejected[i]], bool) for i, name in enumerate(names)})


def passes(texts: Texts, standing: np.ndarray, rules: list[Callable[[Texts], np.ndarray]]) -> np.ndarray:
    """Which texts pass all rules; only those marked in `standing` are tested, and each only until a rule rejects it."""
    rows = np.flatnonzero(standing)
    left = texts if len(rows) == len(texts) else texts.only(rows)
    for rule in rules:
        kept = ~rule(left)
        if not kept.all():
            rows, left = rows[kept], left.only(np.flatnonzero(kept))
    return np.isin(np.arange(len(texts)), rows)


def judged(docs: DataFrame, rules: dict[str, Callable[[Texts], np.ndarray]] = RULES) -> DataFrame:
    """What each document (doc_id, text) measures, and whether it is worth keeping.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept.
    Words lie between ASCII white space. A document fails the base with under 20 words, or with over
    30 % of them in stretches of WINDOW words that it holds more than once. It is kept if it passes the
    base and all `rules`, whatever their order. Null and empty texts have no words and fail; a null
    doc_id and repeated rows are kept as they are. Every text is measured whole.
    """
    ordered = [rules[name] for name in _measured_order(docs, rules)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column("text")):
                texts = Texts(data, offsets)
                failed = fails_base(texts)
                counts = [texts.n_words, texts.word_chars, texts.n_symbols, texts.lines[1], texts.n_repeat_words]
                columns = [batch.column("doc_id").slice(row, len(texts)), *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(passes(texts, ~failed, ordered))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean")

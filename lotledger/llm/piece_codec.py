"""Ids of a SentencePiece vocabulary for whole texts by a streaming Viterbi search, and back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
CACHED_WORDS = 400_000
NEVER = float("-inf")


class PieceCodec:
    """Segments text into the vocabulary's pieces with the highest total score.

    That is how a unigram model encodes. A merge (BPE) model's own encoder joins pieces by rank
    instead, so many words get other ids here than from it; they decode to the same text.

    Works on models without text normalisation. A character that no piece has becomes its UTF-8
    byte pieces, at a score ten below that of any piece.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
        # A tree of characters: each leads to (the characters that may follow, score, id), with a score of -inf where no piece ends.
        self.tree: dict[str, tuple] = {}
        for piece, (score, i) in sorted(self.pieces.items()):
            node = self.tree
            for char in piece[:-1]:
                node = node.setdefault(char, ({}, NEVER, -1))[0]
            node[piece[-1]] = ({}, score, i)
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for score, _ in self.pieces.values()) - 10
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.bytes_of = [b""] * len(ids)
        for i in plain:
            self.bytes_of[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        # Every path has a boundary before the first space of a run and around a newline, if no piece reaches across.
        across = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces)
        self.parts = re.compile(".+" if across else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.S)
        self.known: dict[str, list[int]] = {}

    def stream(self, text: str) -> Iterator[list[int]]:
        """Yield the ids of `text`, committed as soon as they are certain.

        Only positions within the longest piece of the current one can still be continued. When the
        best paths to all of these share a boundary, everything before it is final and is dropped.
        """
        size, longest, window = len(text), self.longest, 4 * self.longest
        base, at = 0, 0  # position of best[0], and the current one counted from there
        best, back = [0.0] + [NEVER] * longest, [(0, -1)] * (longest + 1)  # best score to each position; start and id of its last piece
        for start in range(size):
            here, stop, follow = best[at], at, self.tree
            for char in text[start : start + longest]:
                if (step := follow.get(char)) is None:
                    break
                follow, score, piece = step
                stop += 1
                if here + score > best[stop]:
                    best[stop], back[stop] = here + score, (at, piece)
            if text[start] not in self.pieces and here + self.unknown > best[at + 1]:
                best[at + 1], back[at + 1] = here + self.unknown, (at, -1)
            at += 1
            best.append(NEVER)
            back.append((0, -1))
            if start + 1 == size:
                yield self._walk(text, back, base, at)
            elif at >= window:
                alive = {at, *(i for i in range(at + 1, at + longest) if best[i] > NEVER)}
                while len(alive) > 1:
                    late = max(alive)
                    alive.remove(late)
                    alive.add(back[late][0])
                if sure := alive.pop():
                    yield self._walk(text, back, base, sure)
                    best, back = best[sure:], [(max(i - sure, 0), piece) for i, piece in back[sure:]]
                    base, at = base + sure, at - sure

    def _walk(self, text: str, back: list[tuple[int, int]], base: int, end: int) -> list[int]:
        """The ids of the best path from `base` to `end` positions after it."""
        parts = []
        while end:
            start, piece = back[end]
            parts.append([piece] if piece >= 0 else [self.byte_ids[b] for b in text[base + start : base + end].encode()])
            end = start
        return [i for part in reversed(parts) for i in part]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; an empty text has none."""
        if not text:
            return []
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        out: list[int] = []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = self.known.get(part)
            if ids is None:
                ids = [i for done in self.stream(part) for i in done]
                if len(part) <= 64:
                    self.known[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`, without the space that encoding puts in front."""
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")[1:]


_codecs: dict[str, PieceCodec] = {}


def _codec(path: str) -> PieceCodec:
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, ids, round_trip) for each row of (doc_id, text).

    round_trip says whether decoding the ids gives the text back, which fails only for texts that
    hold the space mark U+2581 itself. A null text counts as empty and has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [codec.encode(t) for t in texts]
                same = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                columns = [part.column("doc_id"), pa.array(map(len, ids), pa.int32()), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces int, ids array<int>, round_trip boolean")


def default_model() -> str:
    """The byte-fallback vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

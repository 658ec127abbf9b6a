"""Passages that earlier documents hold already, found by partitioned suffix sorting.

Two equal strings of `WIDTH` bytes hold the same smallest hash of their `SEED`-byte windows, their key.
Neighbouring strings mostly share a key, so a text falls into runs of strings with one key. Keys deal
the runs out to buckets in which every string meets all its equals, and each bucket sorts its own
suffixes. Runs whose key no other document has are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text_hashes import U64, byte_blocks, in_stretches, mixed, window_hashes

WIDTH = 50
SEED = 20
SHALLOW = 24  # bytes sorted by multikey quicksort; a multiple of 8
BUCKET_BYTES = 40 << 20  # text behind one bucket of keys
STRETCH = 12 << 20  # text that a task looks at together
KEY = U64((1 << 48) - 1)


def key_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, number of strings, key) of each run of strings with one key, within single texts."""
    least = window_hashes(data, SEED)
    size, span = 1, WIDTH - SEED + 1
    if len(least) < span:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, U64),)
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    # A string that reaches into the next text is none: mark the ends of texts as runs of their own.
    marks = np.zeros(len(least) + 1, np.int64)
    np.add.at(marks, np.clip(np.maximum(offsets[1:] - WIDTH + 1, offsets[:-1]), 0, len(least)), 1)
    np.add.at(marks, np.clip(offsets[1:], 0, len(least)), -1)
    inside = np.cumsum(marks)[:-1] == 0
    first = np.ones(len(least), bool)
    first[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first[offsets[:-1][offsets[:-1] < len(least)]] = True
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(least)))
    own = inside[starts]
    starts, counts = starts[own], counts[own]
    return np.searchsorted(offsets, starts, "right") - 1, starts, counts, least[starts] & KEY


def _packed(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(blobs: list[bytes]) -> np.ndarray:
    narrow = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, 6)
    out = np.zeros((len(narrow), 8), np.uint8)
    out[:, :6] = narrow
    return out.view(U64).ravel()


ANSWERS = "part int, rows binary, found binary"


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


def _squeezed(x: np.ndarray) -> bytes:
    return len(x).to_bytes(8, "little") + pa.compress(x.tobytes(), "zstd", asbytes=True)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    """All rows' arrays of one squeezed column, end to end."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(pa.decompress(x[8:], size * int.from_bytes(x[:8], "little"), "zstd", asbytes=True), kind) for x in table.column(name).to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts])


def _answers(rows: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """What a bucket found out about `rows`, in one table row for each of `parts` parts of all documents."""
    part = (rows.view(U64) % U64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = [c for c in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(c)]
    return pa.table({
        "part": pa.array([int(part[c[0]]) for c in cuts], pa.int32()),
        "rows": pa.array([_squeezed(rows[c]) for c in cuts], pa.binary()),
        "found": pa.array([_squeezed(values[c].view(np.uint8).ravel()) for c in cuts], pa.binary()),
    })


def _by_document(table: pa.Table) -> pa.Table:
    """All answers about each document of one part, end to end in one table row."""
    rows = _column(table, "rows", np.int64)
    values = _column(table, "found", np.uint8).reshape(len(rows), -1)
    order = np.argsort(rows, kind="stable")
    rows, values = rows[order], values[order]
    starts = _groups(rows)
    ends = np.append(starts[1:], len(rows)).tolist()
    return pa.table({"row": pa.array(rows[starts], pa.int64()), "found": pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary())})


def _emit_keys(buckets: int):
    """Each batch names a key once: with the row that has it, or, if several have it, as known to be shared."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_stretches(batches, STRETCH):
            ids = batch.column("row").to_numpy()
            found = [(ids[row + text], keys) for row, data, offsets in byte_blocks(batch.column("text")) for text, _, _, keys in [key_runs(data, offsets)]]
            rows, keys = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, U64))
            order = np.lexsort((rows, keys))
            rows, keys = rows[order], keys[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[: len(keys)]
            rows, keys = rows[new], keys[new]
            starts = _groups(keys)
            sizes = np.diff(np.append(starts, len(keys)))
            many = np.repeat(sizes > 1, sizes)
            out = []
            # Rows whose key is known to be shared need no answer from a bucket; they only pass through.
            shared = np.lexsort((keys[many], rows[many]))
            for at in range(0, len(shared), 1 << 18):
                part = shared[at : at + (1 << 18)]
                out.append((int(keys[many][part[0]] % U64(buckets)), True, rows[many][part].tobytes(), _packed(keys[many][part])))
            owner, single = np.where(sizes > 1, 0, rows[starts]), keys[starts]
            bucket = (single % U64(buckets)).astype(np.int64)
            order = np.lexsort((owner, bucket))
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    out.append((int(bucket[part[0]]), False, owner[part].tobytes(), _packed(single[part])))
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.binary(), pa.binary()), strict=True)], ["bucket", "known", "rows", "keys"])

    return emit


def _shared_keys(table: pa.Table, parts: int) -> pa.Table:
    """Which keys of which documents other documents have as well."""
    known = np.array(table.column("known").to_pylist(), bool)
    rows, keys = table.column("rows").to_pylist(), table.column("keys").to_pylist()
    take = lambda x, want: [b for b, k in zip(x, known, strict=True) if k == want]
    asked, own = np.frombuffer(b"".join(take(rows, False)), np.int64), _unpacked(take(keys, False))
    order = np.argsort(own, kind="stable")
    asked, own = asked[order], own[order]
    sizes = np.diff(np.append(_groups(own), len(own)))
    hit = np.repeat(sizes > 1, sizes) & (asked != 0) if len(own) else np.empty(0, bool)
    asked = np.concatenate([asked[hit], np.frombuffer(b"".join(take(rows, True)), np.int64)])
    own = np.concatenate([own[hit], _unpacked(take(keys, True))])
    return _answers(asked, own, parts)


RUNS = {"rows": np.int64, "docs": np.int64, "starts": np.int64, "lengths": np.int32, "bytes": np.uint8, "done_rows": np.int64, "done_starts": np.int64, "done_ends": np.int64}


def _emit_runs(buckets: int):
    """Send the text of each run with a shared key to the key's bucket.

    Equal runs of one batch are sent once, for the smallest document. The others are known to be
    repeated and only pass through, so a passage that a third of all documents hold stays small.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_stretches(batches, STRETCH):
            ids, shared = batch.column("row").to_numpy(), batch.column("shared").to_pylist()
            docs = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            texts, found = [], []
            before = 0
            for row, data, offsets in byte_blocks(batch.column("text")):
                text, starts, counts, keys = key_runs(data, offsets)
                lists = [np.frombuffer(s, U64) for s in shared[row : row + len(offsets) - 1]]
                wanted = np.concatenate([mixed(k + (U64(i) << U64(48))) for i, k in enumerate(lists)])
                hit = np.isin(mixed(keys + (text.astype(U64) << U64(48))), wanted)
                found.append((row + text[hit], starts[hit] + before, starts[hit] - offsets[text[hit]], counts[hit] + WIDTH - 1, keys[hit]))
                texts.append(data)
                before += len(data)
            if not found:
                continue
            data = np.concatenate(texts)
            text, places, starts, lengths, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            raw = data.tobytes()
            order = np.argsort(docs[text], kind="stable")
            first: dict[bytes, int] = {}
            own = docs[text].tolist()
            sent, done = [], []
            for i, a, n in zip(order.tolist(), places[order].tolist(), lengths[order].tolist(), strict=True):
                known = first.setdefault(raw[a : a + n], i)
                (done if own[known] < own[i] else sent).append(i)
            sent, done = np.array(sent, np.int64), np.array(done, np.int64)
            bucket = np.concatenate([keys[sent] % U64(buckets), ids[text[done]].view(U64) % U64(buckets)]).astype(np.int64)
            index, passes = np.concatenate([sent, done]), np.arange(len(bucket)) >= len(sent)
            order = np.lexsort((starts[index], text[index], passes, bucket))
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if not len(part):
                    continue
                one, rest = index[part[~passes[part]]], index[part[passes[part]]]
                ends = np.cumsum(lengths[one])
                at = np.arange(ends[-1] if len(one) else 0) + np.repeat(places[one] - (ends - lengths[one]), lengths[one])
                columns = [ids[text[one]], docs[text[one]], starts[one], lengths[one], data[at], ids[text[rest]], starts[rest], starts[rest] + lengths[rest]]
                arrays = [pa.array([_squeezed(c.astype(k))], pa.binary()) for c, k in zip(columns, RUNS.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([int(bucket[part[0]])], pa.int32()), *arrays], ["bucket", *RUNS])

    return emit


def equal_strings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, firsts): `starts` sorted by the WIDTH bytes there, and where in that order each distinct string begins.

    Deep-shallow sorting. A multikey quicksort orders the strings by eight bytes at a time, going on
    only where they are tied, down to SHALLOW bytes. What is tied then has a long common prefix and
    goes into blind tries: each group branches at the first byte in which any two members differ, so
    bytes in between are skipped. All groups branch together, one level at a time.
    """
    words = np.append(data, np.zeros(8, np.uint8)).astype(U64)
    for shift in (8, 16, 32):
        words = (words[: -(shift // 8)] << U64(shift)) | words[shift // 8 :]
    order = np.argsort(words[starts], kind="stable")
    first = np.append(True, np.diff(words[starts[order]]) != 0)

    def tied() -> tuple[np.ndarray, np.ndarray]:
        group = np.cumsum(first) - 1
        at = np.flatnonzero(np.bincount(group)[group] > 1)
        return at, group[at]

    for depth in range(8, SHALLOW, 8):
        at, group = tied()
        if not len(at):
            return order, np.flatnonzero(first)
        value = words[starts[order[at]] + depth]
        turn = np.lexsort((value, group))
        order[at] = order[at[turn]]
        value = value[turn]
        first[at[1:]] |= value[1:] != value[:-1]  # members of other groups start with a mark already
    at, group = tied()
    while len(at):
        rest = data[starts[order[at]][:, None] + np.arange(SHALLOW, WIDTH)]
        heads = _groups(group)
        number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(group))))
        differs = np.logical_or.reduceat(rest != rest[heads][number], heads, axis=0)
        branches = differs.any(1)[number]
        at, group, number, rest = at[branches], group[branches], number[branches], rest[branches]
        if not len(at):
            break
        value = rest[np.arange(len(at)), differs.argmax(1)[number]]
        turn = np.lexsort((value, group))
        order[at] = order[at[turn]]
        value = value[turn]
        new = np.append(True, (value[1:] != value[:-1]) | (group[1:] != group[:-1]))
        first[at] |= new
        group = np.cumsum(new) - 1
        keep = np.bincount(group)[group] > 1
        at, group = at[keep], group[keep]
    return order, np.flatnonzero(first)


def _repeated(table: pa.Table, parts: int) -> pa.Table:
    """Byte ranges of a bucket's runs that documents with a smaller order hold as well."""
    rows, docs, starts, lengths, data, done_rows, done_starts, done_ends = (_column(table, k, kind) for k, kind in RUNS.items())
    if not len(rows):
        return _answers(done_rows, np.stack([done_starts, done_ends], 1), parts)
    lengths = lengths.astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    # Equal runs need sorting once, under their smallest document.
    raw = data.tobytes()
    number: dict[bytes, int] = {}
    same = np.array([number.setdefault(raw[a : a + n], len(number)) for a, n in zip(begins.tolist(), lengths.tolist(), strict=True)], np.int64)
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, same, docs)
    one = np.unique(same, return_index=True)[1]
    strings = lengths[one] - WIDTH + 1
    run = np.repeat(np.arange(len(one)), strings)
    at = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    order, firsts = equal_strings(data, begins[one][run] + at)
    owners = np.minimum.reduceat(least[run[order]], firsts)
    earliest = np.empty(len(run), np.int64)
    earliest[order] = np.repeat(owners, np.diff(np.append(firsts, len(order))))
    # For each distinct run: its stretches of strings with one earliest document.
    edge = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (earliest[1:] != earliest[:-1])))
    sizes = np.diff(np.append(edge, len(run)))
    per_run = np.bincount(run[edge], minlength=len(one))
    offsets = np.cumsum(per_run) - per_run
    stretch = np.repeat(offsets[same] - np.append(0, np.cumsum(per_run[same])[:-1]), per_run[same]) + np.arange(per_run[same].sum())
    owner = np.repeat(np.arange(len(rows)), per_run[same])
    gone = earliest[edge][stretch] < docs[owner]
    owner, stretch = owner[gone], stretch[gone]
    start = starts[owner] + at[edge][stretch]
    end = start + sizes[stretch] + WIDTH - 1
    ranges = np.stack([np.concatenate([start, done_starts]), np.concatenate([end, done_ends])], 1)
    return _answers(np.concatenate([rows[owner], done_rows]), ranges, parts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1_000):
            part = batch.slice(first, 1_000)
            sizes, removed, spans, kept = [], [], [], []
            for text, ranges in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("removed").to_pylist(), strict=True):
                text = text or b""
                runs = 0
                sizes.append(len(text))
                if ranges:
                    found = np.frombuffer(ranges, np.int64).reshape(-1, 2)
                    marks = np.bincount(found[:, 0], minlength=len(text) + 1) - np.bincount(found[:, 1], minlength=len(text) + 1)
                    gone = np.cumsum(marks)[:-1] > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                removed.append(sizes[-1] - len(text))
                spans.append(runs)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary()), part.column("rest")],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"])


def without_repeats(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, rest) for every row of (doc_id, text).

    A text's UTF-8 bytes lose each byte covered by a string of WIDTH bytes that also starts in a
    document with a smaller doc_id, judged on the given texts; kept (binary) is what is left. Null
    texts count as empty, rows with one doc_id never take from each other, and a null doc_id counts
    as the largest. Exactly repeated rows get equal results. rest is a struct of the columns `carried`.
    """
    rest = F.struct(*(carried or [F.lit(None).cast("int").alias("none")])).alias("rest")
    # Both joins below read the same columns, so Spark shuffles the texts once for the two of them.
    text = docs.select("doc_id", "text", rest, F.xxhash64("doc_id", "text").alias("row"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    shared = (
        text.select("row", "text").mapInArrow(_emit_keys(buckets), "bucket int, known boolean, rows binary, keys binary")
        .groupBy("bucket").applyInArrow(lambda table: _shared_keys(table, buckets), ANSWERS)
        .groupBy("part").applyInArrow(_by_document, "row long, found binary").withColumnRenamed("found", "shared")
    )
    removed = (
        text.join(shared, "row")
        .mapInArrow(_emit_runs(8 * buckets), "bucket int, " + ", ".join(f"{k} binary" for k in RUNS))
        .groupBy("bucket").applyInArrow(lambda table: _repeated(table, buckets), ANSWERS)
        .groupBy("part").applyInArrow(_by_document, "row long, found binary").withColumnRenamed("found", "removed")
    )
    return text.join(removed, "row", "left").mapInArrow(
        _cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, rest {text.schema['rest'].dataType.simpleString()}")

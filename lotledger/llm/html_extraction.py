"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the DOM."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_PAGES = 300  # pages whose text the training pages are made of, at most
FIT_BLOCKS = 200  # blocks of each of them, at most, from all over the page
NEAREST = 100  # elements around a block that its features see
FIT_LENGTH = 20_000  # characters at the end of a block; features don't tell longer ones apart
WIDTH = 1 << 12  # hashed features
BODY, BOILERPLATE = 1, 0

#: Elements whose text isn't shown.
HIDDEN = frozenset("script style noscript template head iframe svg math object textarea select option datalist audio video canvas".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key ends an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]{2,}")


#: Comments, tags with their attributes (quotes may hold ">"), and declarations. Nothing is tried twice, so time grows with the text.
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+|[^>]*+)>|<[!?][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title")}


class Block(NamedTuple):
    """A stretch of text between the borders of block elements."""

    text: str
    linked: int  # characters in links
    path: tuple[tuple[str, tuple[str, ...]], ...]  # block elements around it: tag, words of class, id and role
    marked: bool  # labelled as main text, in training pages


def leaf_blocks(html: str) -> list[Block]:
    """The page's blocks in order, with character references decoded; an empty page has none.

    A tag without its ">" is text. A block element ends the links that began inside it.
    """
    blocks: list[Block] = []
    path: list[tuple[str, tuple[str, ...], bool]] = []  # open block elements
    opened: Counter[str] = Counter()
    text: list[str] = []
    hidden = marked = linked = at = 0
    link = -1  # number of open elements where the open link began
    last = html.rfind(">") + 1

    def leave(depth: int) -> None:
        nonlocal hidden, marked, link
        while len(path) > depth:
            tag, _, body = path.pop()
            opened[tag] -= 1
            hidden -= tag in HIDDEN
            marked -= body
        if link > depth:
            link = -1

    def end_block() -> None:
        nonlocal linked
        if text:
            if whole := " ".join(unescape("".join(text)).split()):
                blocks.append(Block(whole, linked, tuple(x[:2] for x in path[-NEAREST:]), marked > 0))
            text.clear()
            linked = 0

    while True:
        found = _MARKUP.search(html, at, last) if at < last else None
        end = found.start() if found else len(html)
        if not found and (comment := html.find("<!--", max(at, last))) >= 0:
            end = comment
        data = html[at:end]
        if data and not hidden:
            text.append(data)
            linked += len(data) * (link >= 0)
        if not found:
            end_block()
            return blocks
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            if at == last and html.startswith("<!--", found.start()) and not html.endswith("-->", found.start() + 4, at):
                at = last = len(html)  # a comment without an end
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                link = -1 if closing else len(path)
            continue
        end_block()
        if closing:
            if opened[tag]:
                leave(next(d for d in range(len(path) - 1, -1, -1) if path[d][0] == tag))
            continue
        ends = CLOSES.get(tag, ())
        while path and (path[-1][0] == "p" or path[-1][0] in ends):
            leave(len(path) - 1)
        if tag in VOID:
            continue
        names = tuple(w for v in _NAMES.findall(attributes) for w in _WORD.findall(v.lower())) if "=" in attributes else ()
        path.append((tag, names, "data-body" in attributes))
        opened[tag] += 1
        marked += path[-1][2]
        hidden += tag in HIDDEN
        if tag in _RAW_END:
            raw_end = _RAW_END[tag].search(html, at)
            at = raw_end.start() if raw_end else len(html)


@lru_cache(100_000)
def _column(name: str) -> int:
    return zlib.crc32(name.encode()) % WIDTH


@lru_cache(100_000)
def _path_columns(path: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[int, ...]:
    names = {"always", f"tag {path[-1][0]}" if path else "tag none"}
    names |= {f"in {tag}" for tag, _ in path} | {f"named {w}" for _, words in path for w in words}
    return tuple(_column(n) for n in sorted(names))


def block_features(blocks: list[Block]) -> list[tuple[int, ...]]:
    """Hashed features of each block: ancestors' tags and attribute words, length, links, marks and place."""
    last = len(blocks) - 1
    return [
        (
            *_path_columns(b.path),
            _column(f"words {min(len(b.text) // 6, 400).bit_length()}"),
            _column(f"links {4 * min(b.linked, len(b.text)) // len(b.text)}"),
            _column("sentence" if b.text[-1] in ".!?\"”" else "no end"),
            _column(f"first {at == 0} last {at == last}"),
            _column(f"sign {'©' in b.text or '|' in b.text}"),
        )
        for at, b in enumerate(blocks)
    ]


#: Layouts for training pages: (outer mark-up before, after) of the main text.
FRAMES = [
    ("<article>", "</article>"), ("<main>", "</main>"), ('<main><article class="post">', "</article></main>"),
    ('<div class="content">', "</div>"), ('<div id="main"><div class="entry content">', "</div></div>"),
    ('<section class="article body">', "</section>"), ('<div class="wrapper"><div class="story text">', "</div></div>"),
    ("<table><tr><td>", "</td></tr></table>"), ("<div>", "</div>"),
]
#: What surrounds or interrupts the main text; {x} is a short text, {l} a list of links.
BEFORE = ["<header><h2>{x}</h2></header>", '<div class="header">{x}</div>', "<nav><ul>{l}</ul></nav>", '<ul class="menu navigation">{l}</ul>', '<div class="cookie notice banner">{x}</div>', '<div class="ad">{x}</div>', '<div class="breadcrumb">{l}</div>', '<div role="navigation">{l}</div>', '<div class="alert message">{x}</div>']
WITHIN = ['<aside class="related">{l}</aside>', '<div class="ad advert sponsored">{x}</div>', '<div class="share social">{l}</div>', '<div class="newsletter promo"><form><label>{x}</label><input><button>{x}</button></form></div>']
AFTER = ['<aside class="sidebar widget"><p>{x}</p><ul>{l}</ul></aside>', "<footer>&copy; {x}</footer>", '<div id="footer"><p>{x}</p></div>', '<section id="comments" class="comments"><div class="comment"><p>{x}</p></div><div class="comment reply"><p>{x}</p></div></section>', '<ol class="comment list"><li class="comment"><p>{x}</p></li><li><p>{x}</p></li></ol>', "<form><p>{x}</p><button>{x}</button></form>", '<div class="sidebar">{x}</div>', '<div class="related recommended">{l}</div>']


def training_pages(texts: list[str], pages: int = 400, seed: int = 0) -> list[str]:
    """Labelled pages: real texts in varied layouts, the main text's elements marked by `data-body`."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]

    def short() -> str:
        words = pick(texts).split()
        at = rng.integers(len(words))
        return " ".join(words[at : at + rng.integers(2, 30)])

    def fill(part: str) -> str:
        while "{x}" in part:
            part = part.replace("{x}", short(), 1)
        return part.replace("{l}", "".join(f"<li><a href='/'>{pick(pick(texts).split())}</a></li>" for _ in range(rng.integers(2, 8))))

    some = lambda parts, most: "".join(fill(parts[i]) for i in rng.permutation(len(parts))[: rng.integers(0, most + 1)])
    out = []
    for _ in range(pages):
        before, after = pick(FRAMES)
        kinds = ["p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre"]
        body = [f"<h1 data-body>{short()}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 10)):
            tag = pick(kinds)
            text = short() if tag in ("h2", "li") or rng.random() < 0.3 else pick(texts)
            body.append(f"<{tag} data-body>{text}</{tag}>")
            if rng.random() < 0.08:
                body.append(fill(pick(WITHIN)))
        out.append(f"<body>{some(BEFORE, 4)}{before}{''.join(body)}{after}{some(AFTER, 4)}</body>")
    return out


def _potentials(blocks: list[tuple[int, ...]], weights: np.ndarray) -> np.ndarray:
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    return np.add.reduceat(weights[np.concatenate(blocks)], starts)


def train(pages: list[str], epochs: int = 6, rate: float = 0.5, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Feature and transition weights that maximise the likelihood of the marked pages (AdaGrad)."""
    weights, moves = np.zeros((WIDTH, 2)), np.zeros((2, 2))
    seen_w, seen_m = np.full(weights.shape, 1e-2), np.full(moves.shape, 1e-2)
    data = []
    for page in pages:
        if blocks := leaf_blocks(page):
            data.append((block_features(blocks), np.array([int(b.marked) for b in blocks])))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for at in rng.permutation(len(data)):
            blocks, labels = data[at]
            scores = _potentials(blocks, weights)
            n = len(blocks)
            ahead, behind = scores.copy(), np.zeros((n, 2))
            for t in range(1, n):
                ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + moves))
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp(*(moves + scores[t + 1] + behind[t + 1]).T)
            total = np.logaddexp(*ahead[-1])
            wrong = np.eye(2)[labels] - np.exp(ahead + behind - total)
            step = np.zeros((2, 2))
            for t in range(1, n):
                step[labels[t - 1], labels[t]] += 1
                step -= np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - total)
            seen_m += step**2
            moves += rate * step / np.sqrt(seen_m)
            columns = np.concatenate(blocks)
            change = np.zeros((WIDTH, 2))
            np.add.at(change, columns, np.repeat(wrong, [len(b) for b in blocks], axis=0))
            used = np.unique(columns)
            change = change[used] - decay * weights[used]
            seen_w[used] += change**2
            weights[used] += rate * change / np.sqrt(seen_w[used])
    return weights, moves


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The most likely labels of one page."""
    (a, b), back = scores[0], []
    (m00, m01), (m10, m11) = moves.tolist()
    for x, y in scores[1:].tolist():
        back.append((int(b + m10 > a + m00), int(b + m11 > a + m01)))
        a, b = max(a + m00, b + m10) + x, max(a + m01, b + m11) + y
    labels = [int(b > a)]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def extract(html: str, weights: np.ndarray, moves: np.ndarray) -> str:
    """The main text of one page: its blocks of white-space-normalised text, joined by newlines."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    labels = viterbi(_potentials(block_features(blocks), weights), moves)
    return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label == BODY)


def _some_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of blocks of each page that has any, after reading the whole page."""
    for batch in batches:
        for place, html in zip(batch.column("place").to_pylist(), batch.column("html"), strict=True):
            if blocks := leaf_blocks(html.as_py()):
                texts = [b.text[-FIT_LENGTH:].strip() for b in blocks[:: -(-len(blocks) // FIT_BLOCKS)]]
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([texts], pa.list_(pa.string()))], ["place", "texts"])


def sample_texts(pages: DataFrame) -> list[str]:
    """Block texts of at most FIT_PAGES pages; none only if no page holds text."""
    full = pages.where(F.length("html") > 0).select(F.xxhash64("page_id", F.length("html")).alias("place"), "html")
    last = full.select("place").orderBy("place").limit(FIT_PAGES).agg(F.max("place")).first()[0]
    if last is None:
        return []
    for some in (full.where(F.col("place") <= last), full.where(F.col("place") > last)):
        if found := some.mapInArrow(_some_blocks, "place long, texts array<string>").limit(FIT_PAGES).collect():
            return [text for row in sorted(found) for text in row.texts]
    return []


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of (page_id, url, html).

    The model is fitted on training pages in varied layouts, whose texts come from at most FIT_PAGES
    of the given pages. A null or empty page has an empty text, and so has every page if none holds text.
    """
    texts = sample_texts(pages)
    if not texts:
        return pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    weights, moves = train(training_pages(texts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [extract(h or "", weights, moves) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")

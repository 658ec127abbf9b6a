"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import (
    exact_search, html_extraction, language_model, near_documents, near_vectors, packing, piece_codec, repeated_passages, sharding, toxicity,
)
from lotledger.llm.components import components

DOCS = "doc_id long, text string, score string, row int"  # two columns that clash with names inside the operators


def make_texts(seed: int = 1) -> dict[int, str | None]:
    """Invented texts with exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéößñ", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts: list[str | None] = [prose(rng.randint(5, 200)) for _ in range(40)]
    passage = prose(30)
    texts += [prose(20) + passage + prose(20) for _ in range(6)] + [texts[3]] * 5
    for _ in range(6):
        own = texts[7].split()
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    texts += [None, "", " \n ", "one", "One two", "one two", "a" * 300, "a" * 120, prose(9_000), "x\ty. Z, 漢字 <|endoftext|> .,", texts[5][:60]]
    order = list(range(0, 3 * len(texts), 3))
    rng.shuffle(order)
    return dict(zip(order, texts, strict=True))


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def split(text: str | None) -> list[str]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_repeated_passages(docs, nothing, texts):
    first: dict[bytes, int] = {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raw):
        for at in range(len(raw[i]) - 49):
            first.setdefault(raw[i][at : at + 50], i)
    for row in repeated_passages.without_repeats(docs).collect():
        data = raw[row.doc_id]
        gone = set()
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < row.doc_id:
                gone.update(range(at, at + 50))
        assert bytes(row.kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), sum(at - 1 not in gone for at in gone))
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_suffix_groups_are_exact():
    rng = np.random.default_rng(0)
    data = np.concatenate([rng.integers(97, 99, 3_000), np.full(200, 97), np.tile(rng.integers(97, 123, 70), 5)]).astype(np.uint8)
    starts = np.arange(len(data) - repeated_passages.WIDTH + 1)
    order, firsts = repeated_passages.equal_strings(data, starts)
    strings = [data[s : s + repeated_passages.WIDTH].tobytes() for s in starts[order]]
    assert sorted(order.tolist()) == starts.tolist()
    assert firsts.tolist() == [i for i, s in enumerate(strings) if i == 0 or s != strings[i - 1]]
    assert len(firsts) == len(set(strings))


def test_near_documents(docs, nothing, texts):
    sets = {}
    for i, t in texts.items():
        w = split(t)
        sets[i] = {tuple(w[at : at + 5]) for at in range(len(w) - 4)} or ({tuple(w)} if w else set())
    top = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    top[a] = min(top[a], top[b])
    found = near_documents.near_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), top[i], top[i] == i) for i in sets}
    assert near_documents.near_documents(nothing).count() == 0


def test_near_documents_just_at_a_lower_threshold(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 3_000, 2):
        own = [str(rng.randrange(10**9)) for _ in range(54)]
        # 45 shingles each, of which 40 are shared: 80 % of the union.
        rows += [(i, " ".join(own[:49])), (i + 1, " ".join(own[:44] + own[49:]))]
    found = near_documents.near_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert sum(r.component_id != r.doc_id // 2 * 2 for r in found) <= 1
    assert near_documents.band_width(85) == 8


def test_register_estimate_follows_similarity():
    rng = np.random.default_rng(1)
    pool = np.sort(rng.integers(0, 1 << 63, 3_000).astype(np.uint64))
    one, other = pool[:2_000], pool[500:2_500]
    guess = near_documents.estimate(near_documents.registers(one), 2_000, near_documents.registers(other)[None], np.array([2_000]))[0]
    assert abs(guess - 0.6) < 0.15
    merged = np.maximum(near_documents.registers(one), near_documents.registers(other))
    assert (merged == near_documents.registers(pool[:2_500])).all()


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + rng.standard_normal(16) * (0.1 if i % 3 else 1)).tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, rows[0][1])]
    frame = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, n int")
    good = rows + odd[-1:]
    x = np.array([v for _, v in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    assert len(found) == 305 and all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))
    assert all(found[i].n_links <= n for (i, _), n in zip(good, links, strict=True))
    assert sum(r.n_links for r in found.values()) >= 0.9 * links.sum() > 0
    assert near_vectors.near_vectors(frame.where("false")).count() == 0


def test_near_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(unit(rng.standard_normal((2_000, 64))) + np.eye(64)[0])
    across = rng.standard_normal(one.shape)
    across = unit(across - (across * one).sum(1, keepdims=True) * one)
    both = np.hstack([one, 0.905 * one + math.sqrt(1 - 0.905**2) * across]).reshape(-1, 64)
    frame = spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<double>")
    links = (both @ both.T >= 0.9).sum() - len(both)
    assert near_vectors.near_vectors(frame).agg(F.sum("n_links")).first()[0] >= 0.965 * links >= 3_800


def test_pieces_match_exhaustive_search_and_round_trip(docs, texts):
    codec = piece_codec.PieceCodec(piece_codec.default_model())
    rng = random.Random(3)
    for text in ["", "a", " the  thing", "x" * 100, "漢字\nthe"] + ["".join(rng.choices("the ing▁é", k=rng.randint(1, 90))) for _ in range(40)]:
        whole = piece_codec.SPACE + text.replace(" ", piece_codec.SPACE)
        best = [0.0] + [-math.inf] * len(whole)
        for end in range(1, len(whole) + 1):
            for start in range(max(0, end - codec.longest), end):
                if whole[start:end] in codec.pieces:
                    best[end] = max(best[end], best[start] + codec.pieces[whole[start:end]][0])
            if whole[end - 1] not in codec.pieces:
                best[end] = max(best[end], best[end - 1] + codec.unknown)
        scores = {i: s for s, i in codec.pieces.values()}
        ids = codec.encode(text)
        unknown = sum(c not in codec.pieces for c in whole)
        assert not text or sum(scores.get(i, 0) for i in ids) + unknown * codec.unknown == pytest.approx(best[-1])
        assert codec.decode(ids) == text.replace(piece_codec.SPACE, " ")
    found = piece_codec.encode_documents(docs, piece_codec.default_model()).collect()
    assert len(found) == len(texts) and all(r.round_trip for r in found)


def test_packing(docs, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    capacity, want = 256, {}
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        want |= {(i, p // capacity): (p, len(ids[p : p + capacity]), zlib.crc32(np.array(ids[p : p + capacity], "<u4").tobytes())) for p in range(0, len(ids), capacity)}
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(bins) <= math.ceil(sum(r.length for r in rows) / capacity) + 1
    assert packing.pack_documents(nothing, packing.default_tokenizer()).count() == 0


def test_two_documents_replace_a_smaller_one():
    # Filling greedily leaves 6 + 3 and a gap of 1; two shorter ones close it.
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


@pytest.mark.parametrize(("html", "blocks"), [
    ("<p>one</p><" + "a" * 1_000_000, ["one", "<" + "a" * 1_000_000]),
    ("<p>one</p>" + "<a" * 500_000, ["one", "<a" * 500_000]),
    ("<p>one" + "<p><b>x" * 100_000, ["one"] + ["x"] * 100_000),
    ("<p>1 < 2 &lt; 3<!-- two <p>three</p>", ["1 < 2 < 3"]),
    ("<p>one</p><!-- two", ["one"]),
    ("<p title='a > b'>one</p>two</div>", ["one", "two"]),
])
def test_broken_markup_takes_time_in_proportion(html, blocks):
    start = time.monotonic()
    assert [b.text for b in html_extraction.leaf_blocks(html)] == blocks
    assert time.monotonic() - start < 20


def test_sharding(docs, nothing, texts):
    rows = sharding.shard_documents(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert sharding.shard_documents(nothing, 7).count() == 0


def test_copies_that_fit_a_shard_stay_together(spark):
    # Ten shards of 200 rows: five groups of 60 % of a shard, one of a whole third of the rows, pairs, and single texts.
    texts = [f"group {g}" for g in range(5) for _ in range(120)] + ["hot"] * 667 + [f"pair {g // 2}" for g in range(400)]
    texts += [f"single {g}" for g in range(2000 - len(texts))]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10).collect()
    assert set(Counter(r.shard for r in rows).values()) == {200}
    shards: dict[str, set[int]] = {}
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for t, s in shards.items() if t.startswith("group"))
    assert sum(len(s) > 1 for t, s in shards.items() if t.startswith("pair")) <= 2
    assert len(shards["hot"]) <= 5


def test_exact_search(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.standard_normal((200, 24)) * rng.exponential(1, (200, 1)), 2)
    values[50:60] = values[0]
    odd = [(900, None), (901, [float("inf")] * 24), (902, [None] * 24)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole, want = np.floor(1024 * values).astype(np.int64), set()
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert exact_search.exact_top_k(frame.where("false"), F.lit(True)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2_000)]
    insults = ["zorgat", "plimth", "krundo"]  # invented for the test
    rows = []
    for i in range(600):
        own = rng.choices(words, k=60)
        for _ in range(4 * (i % 4 == 0)):
            own.insert(rng.randrange(60), rng.choice(insults))
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame.drop("toxic"), frame.where("doc_id < 400"), ["doc_id"]).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.3) == (t == 1) for i, _, t in rows[400:]) >= 190
    assert toxicity.toxicity_scores(frame.drop("toxic"), frame.where("false"), ["doc_id"]).where("score = 0").count() == 602


def test_main_text_of_pages(spark):
    texts = ["The first paragraph of the story is long enough to read. " * 3, "A second one follows & ends here. " * 2]
    page = (
        '<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/x">Home</a><li><a href="/y">News</a></ul></nav>'
        f'{{}}<h1>A headline</h1><p>{texts[0]}<p>{texts[1].replace("&", "&amp;")}</p>{{}}'
        '<div class="comments"><div class="comment"><p>I liked it.</p></div></div><footer>&copy; someone</footer></body></html>'
    )
    want = "\n".join(["A headline", *(t.strip() for t in texts)])
    rows = [(1, "a", page.format("<article>", "</article>")), (2, "b", page.format('<div class="content">', "</div>")), (3, "c", None), (4, None, ""), (5, "e", "<p")]
    found = {r.page_id: r for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == found[2].text == want and found[1].n_chars == len(want)
    assert found[3].text == found[4].text == "" and len(found) == 5


def test_pages_with_long_scripts_before_their_text(spark):
    page = f"<html><head><script>{'x = 1; ' * 5_000}</script></head><body><nav><a href='/'>Home</a></nav><article>{{}}</article></body></html>"
    story = "".join(f"<p>Sentence number {i} of the story is long enough to read.</p>" for i in range(4))
    frame = spark.createDataFrame([(i, "a", page.format(story)) for i in range(3)], "page_id long, url string, html string")
    assert all("Sentence number 2" in r.text for r in html_extraction.main_texts(frame).collect())
    # More pages without text than are sampled, and one with text.
    rows = [(i, "a", "<p></p>") for i in range(html_extraction.FIT_PAGES + 50)]
    assert html_extraction.sample_texts(spark.createDataFrame([*rows, (999, "a", "<p>Some text</p>")], frame.schema)) == ["Some text"]


def test_language_model(docs, nothing, texts):
    trains = F.col("doc_id") % 2 == 0
    tokens = {i: [*split(t), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total = sum(counts.values())
    rows = language_model.katz_scores(docs, trains).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert r.score <= 0
    assert sum(r.score - r.base_score for r in rows) > 0
    assert language_model.katz_scores(nothing, trains).count() == 0


@pytest.mark.parametrize("layout", [{}, {"bucket_bytes": 5_000}, {"frequent": 20, "bucket_bytes": 5_000}, {"frequent": 0, "bucket_bytes": 50_000}])
def test_back_off_scores_do_not_depend_on_storage(docs, texts, layout):
    tokens = {i: ["\n", *split(t), "\n"] for i, t in texts.items()}
    learned = [own for i, own in tokens.items() if i % 2 == 0]
    words, pairs = Counter(w for own in learned for w in own[1:]), Counter(p for own in learned for p in zip(own, own[1:]))
    often = lambda counts: np.bincount(np.minimum(list(counts.values()), 7), minlength=8)
    kept = lambda n, factors: n * (factors[n] if n <= 5 else 1)
    one, two = (language_model.good_turing(often(c)) for c in (words, pairs))
    total = sum(words.values())
    unknown = 1 - sum(kept(n, one) for n in words.values()) / total
    lower = lambda w: kept(words[w], one) / total if w in words else unknown
    after: dict[str, dict[str, int]] = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n

    def probability(a: str, b: str) -> float:
        seen = after.get(a, {})
        n = sum(seen.values())
        more = all(c > 5 for c in seen.values())
        if b in seen:
            return kept(seen[b], two) / (n + more)
        left = n + more - sum(kept(c, two) for c in seen.values())
        return left / (n + more) / (1 - sum(map(lower, seen))) * lower(b)

    for r in language_model.katz_scores(docs, F.col("doc_id") % 2 == 0, **layout).collect():
        assert r.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(tokens[r.doc_id], tokens[r.doc_id][1:])))


def test_back_off_probabilities_sum_to_one():
    rng = np.random.default_rng(6)
    lower = rng.dirichlet(np.ones(50))
    counts = np.where(rng.random(50) < 0.4, rng.integers(1, 9, 50), 0)
    discounts = language_model.good_turing(np.bincount(np.minimum(counts, 7), minlength=8))
    weight = language_model.back_off(language_model.successors(np.array([0]), counts, lower), discounts)[0]
    kept = counts * np.where(counts <= 5, discounts[np.minimum(counts, 5)], 1)
    assert np.where(counts > 0, kept / counts.sum(), weight * lower).sum() == pytest.approx(1)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(50, 90)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys([*range(50, 90), 100], 50)}


def test_vocabularies_are_named_by_the_environment():
    assert packing.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])


def test_toxicity_learns_from_few_labels(spark):
    """Nine toxic documents among sixty tie no word to toxicity beyond doubt, but still order the rest."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(80)]
    # Made-up insults in capitals stand for toxic texts.
    text = lambda toxic: " ".join(rng.choices(words, k=30) + (["YOU", rng.choice(["BLORK", "SNURF", "GRUMP"]), "!!!"] * 3 if toxic else ["fine", "day", "."]))
    rows = [(i, text(i % 7 == 0), int(i % 7 == 0)) for i in range(130)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame.drop("toxic"), frame.where("doc_id < 63"), ["doc_id"]).collect()}
    high, low = [scores[i] for i in range(63, 130) if i % 7 == 0], [scores[i] for i in range(63, 130) if i % 7]
    assert min(high) > max(low)

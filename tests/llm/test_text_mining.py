"""Ranked search, phrase mining and quality rules against brute-force versions, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotledger.llm import collocations, quality_rules, ranked_search

DOCS = "doc_id long, text string, lang string, score string, rank int"  # the last two clash with names of the results


def make_rows(seed: int = 5) -> list[tuple]:
    """Invented texts in two languages: frequent phrases, copies, ties and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ7", k=rng.randint(1, 7))) for _ in range(60)]
    phrases = [" ".join(rng.choices(words, k=n)) for n in (2, 3, 4, 5, 6) for _ in range(3)]

    def prose(n: int) -> str:
        out = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words) for _ in range(n)]
        return "".join(w.title() + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "-"]) for w in out)

    texts = [prose(rng.randint(3, 90)) for _ in range(60)]
    texts += [texts[4]] * 5 + [None, "", " .,\n", "one", words[0], prose(6_000), f"{words[1]}|{words[2]}_{words[3]}", "漢字 漢字! İ x\vy"]
    return [(i * 3, t, rng.choice(["en", "de", None, "und"]), "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def fold(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def search_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text))


def brute_search(rows, queries, k=10) -> set[tuple]:
    counts = {(i, at): Counter(search_terms(t)) for at, (i, t, *_) in enumerate(rows)}
    held = Counter(t for c in counts.values() for t in c)
    n_docs, n_terms = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    out = set()
    for item, terms in queries.items():
        found = []
        for (doc, _), c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def test_ranked_search(spark, docs, rows, monkeypatch):
    asked = [(1, rows[3][1]), (2, rows[4][1]), (3, f"{rows[5][1]} {rows[9][1]}"), (4, None), (5, "unheard-of"), (6, rows[-4][1]), (7, "漢字"), (8, rows[7][1]), (8, rows[8][1])]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    terms = defaultdict(set)
    for item, text in asked:
        terms[item].update(search_terms(text))
    want = brute_search(rows, terms)
    assert {tuple(r) for r in ranked_search.ranked_search(docs, queries).collect()} == want
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)  # several blocks of queries, many small segments
    monkeypatch.setattr(ranked_search, "POSTINGS", 150)
    assert {tuple(r) for r in ranked_search.ranked_search(docs.repartition(2), queries).collect()} == want


def test_search_stops_adding_documents_without_changing_the_answer():
    """One segment, with more documents than answers, against the plain sum over all postings."""
    rng = np.random.default_rng(2)
    n_docs, n_terms = 3_000, 12
    postings = [np.sort(rng.choice(n_docs, size, replace=False)) for size in np.linspace(20, 2_900, n_terms).astype(int)]
    gains = [rng.integers(1, 900, len(p)) for p in postings]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in postings])])
    segment = ranked_search._Segment(np.arange(n_docs) * 2, {t: t for t in range(n_terms)}, starts, np.concatenate(postings), np.concatenate(gains), np.array([g.max() for g in gains]))
    weights = [6_000 // (t + 1) ** 2 for t in range(n_terms)]
    plain = np.zeros(n_docs, np.int64)
    for p, g, w in zip(postings, gains, weights, strict=True):
        plain[p] += w * g
    want = np.lexsort((np.arange(n_docs), -plain))[:10]
    scores = np.zeros(n_docs, np.int64)
    for least in (0, int(plain[want[-1]])):
        ids, found = ranked_search.best_in_segment(segment, [(w, t) for t, w in enumerate(weights)], 10, least, scores)
        assert ids.tolist() == (want * 2).tolist() and found.tolist() == plain[want].tolist() and not scores.any()


def test_ranked_search_without_rows(spark, docs, nothing):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.ranked_search(nothing, queries).count() == 0
    assert ranked_search.ranked_search(docs, queries.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "one"), (2, "one one")], "doc_id long, text string")
    assert [r.doc_id for r in ranked_search.ranked_search(nameless, queries).collect()] == [2]


def brute_collocations(rows, least: int, top: int) -> set[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and inside(p, q) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize(("least", "top"), [(12, 2_000), (4, 30)])
def test_collocations(docs, rows, monkeypatch, least, top):
    monkeypatch.setattr(collocations, "EVENTS", 700)  # many summaries, so that they are cut while merging
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 20_000)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 200)
    want = brute_collocations(rows, least, top)
    assert len(want) > 40
    assert {tuple(r) for r in collocations.collocations(docs, least=least, top=top).collect()} == want


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    events = np.concatenate([rng.integers(0, 50, 3_000), rng.integers(50, 5_000, 6_000)]).astype(np.uint64)
    rng.shuffle(events)
    least = 45
    keys, counts, lost = np.empty(0, np.uint64), np.empty(0, np.int64), 0
    for part in np.array_split(events, 20):
        more = np.unique(part, return_counts=True)
        keys, counts, cut = collocations.trimmed(*collocations.distinct(np.append(keys, more[0]), np.append(counts, more[1])), len(events) // least + 1)
        lost += cut
    frequent = {k for k, n in Counter(events.tolist()).items() if n >= least}
    assert 0 < lost < least and frequent <= set(keys[counts + lost >= least].tolist())


def test_summaries_are_merged_in_one_job(spark, docs, monkeypatch):
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 20_000)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would put so few rows into one partition
    context = spark.sparkContext
    context.setJobGroup("summaries", "merging")
    try:
        marks = collocations._survivors(docs.na.fill("und", ["lang"]).select("lang", "text"), 16, 5, None, 1, 1)
        jobs = context.statusTracker().getJobIdsForGroup("summaries")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert marks.any() and len(jobs) == 1


def test_collocations_without_rows(nothing):
    assert collocations.collocations(nothing).count() == 0


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


# Made-up junk, each caught by one rule.
JUNK = {
    "symbols": " ".join(f"word{i}%%%" for i in range(40)), "capitals": " ".join(f"WORD{'ABCDEFG'[i % 7]}{i}" for i in range(40)),
    "length": " ".join(f"{'x' * 30}{i}" for i in range(40)), "letterless": " ".join(f"word{i} {i} -" for i in range(40)),
    "stuttering": " ".join(f"word{i} word{i}" for i in range(40)), "lines": "\n".join(["a line here"] + [f"word{i}\na line here" for i in range(5)] + ["some other words to end"] * 9),
}


def test_quality_measures_and_verdicts(spark, rows):
    fine = " ".join(f"word{i}" for i in range(60))
    twice = " ".join(f"word{i % 30}" for i in range(60))
    more = [*JUNK.values(), fine, twice, "a b\n" * 3 + " a b\na b \n\n \n\r\n", "#é <b>\x0bü|", "p q " * 9, fine + " " + " ".join(fine.split()[:9])]
    made = [(i, t, *rest) for i, t, *rest in rows] + [(1_000 + i, t, "en", "clash", 1) for i, t in enumerate(more)] + [(None, fine, "en", "clash", 1)]
    got = quality_rules.judged(spark.createDataFrame(made, DOCS).repartition(3)).collect()
    assert Counter((r.doc_id, *tuple(r)[1:7]) for r in got) == Counter((i, *brute_measures(t)) for i, t, *_ in made)
    kept = {r.doc_id for r in got if r.kept}
    assert {1_000 + len(JUNK), 1_011, None} <= kept and not kept & set(range(1_000, 1_000 + len(JUNK)))
    assert not any(r.kept and r.base_failed for r in got)


def test_order_of_rules_follows_rejections_per_cost():
    rejected = {"dear": np.array([1, 1, 1, 1, 0, 0], bool), "cheap": np.array([1, 1, 1, 0, 0, 0], bool), "same": np.array([1, 1, 1, 0, 0, 0], bool), "rare": np.array([0, 0, 0, 0, 1, 0], bool)}
    assert quality_rules.by_rejections_per_cost({"dear": 4.0, "cheap": 1.0, "same": 1.5, "rare": 2.0}, rejected) == ["cheap", "rare", "dear", "same"]


def test_verdict_does_not_depend_on_the_order():
    texts = [t.encode() for t in [*JUNK.values(), "some fine words", ""]]
    block = quality_rules.Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    rules, seen = list(quality_rules.RULES.values()), set()
    for seed in range(6):
        random.Random(seed).shuffle(rules)
        seen.add(tuple(quality_rules.passes(block, np.ones(len(texts), bool), rules).tolist()))
    assert len(seen) == 1 and seen.pop()[-2]


def test_quality_rules_without_rows(nothing):
    assert quality_rules.judged(nothing).count() == 0

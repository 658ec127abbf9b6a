"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.storage import written
from lotledger.llm.text_hashes import in_stretches

FIT_ROWS = 20_000  # labelled documents that the model learns from, at most
LEXICON_SIZE = 1_000
STEM_LENGTHS = (4, 5, 6)
LEAST_EVIDENCE = 26.0  # log-likelihood ratio from which a word or stem enters the lexicon, if there are very many
NEAR = 5

#: Second-person words of the languages in which texts are expected.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch tu te toi ton ta tes vous votre ti tus usted ustedes vosotros".split())
#: Characters that stand in for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None})
_DISGUISED = re.compile(r"[A-Za-z]+[0-9@$!*]+[A-Za-z]+")
_CAPITALS = re.compile(r"[A-Z]")
_MARKS = re.compile(r"[^\w\s]+")
_PUNCTUATION = str.maketrans(dict.fromkeys(string.punctuation + "¡¿“”…", " "))
FEATURES = ["lexicon_density", "lexicon_weight", "strongest", "log_hits", "distinct_hits", "near_second_person", "capitals", "exclamations", "punctuation", "disguised", "log_words"]


def keys_of(word: str) -> list[str]:
    """The lexicon keys under which a word is looked up: the word itself and its stems."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a word being tied to the toxic class; 0 if it leans to the clean one."""
    share = (toxic + clean) / (all_toxic + all_clean)
    if not toxic or toxic / all_toxic <= share:
        return 0.0
    return 2 * sum(n * math.log(n / (total * share)) for n, total in ((toxic, all_toxic), (clean, all_clean)) if n)


def features(text: str, lexicon: dict[str, float], heads: frozenset[str]) -> list[float]:
    """The dense features of one whole text, in the order of FEATURES; all 0 for an empty text."""
    if not text:
        return [0.0] * len(FEATURES)
    plain = text
    disguised = _DISGUISED.findall(text)
    if disguised:
        plain = _DISGUISED.sub(lambda m: m[0].translate(DISGUISE), text)
    words = plain.lower().translate(_PUNCTUATION).split()
    hits, found = [], set()
    for at in [i for i, w in enumerate(words) if w[:4] in heads]:
        weight, key = max((lexicon.get(k, 0.0), k) for k in keys_of(words[at]))
        if weight:
            hits.append((at, weight))
            found.add(key)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR) : at + NEAR + 1]) for at, _ in hits)
    n, size = len(words) or 1, len(text)
    return [
        len(hits) / n, sum(w for _, w in hits) / n, max((w for _, w in hits), default=0.0), math.log1p(len(hits)), float(len(found)),
        near / n, len(_CAPITALS.findall(text)) / size, text.count("!") / size,
        len(_MARKS.findall(text)) / size, len(disguised) / n, math.log1p(len(words)),
    ]


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and stems that labelled documents tie to toxicity, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_stretches(batches, 1 << 20):  # the words of a stretch are held together
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set((text or "").lower().translate(_PUNCTUATION).split())
                seen[toxic].update({k for w in words if len(w) > 2 for k in keys_of(w)})
            keys = list(seen[1])  # a key that no toxic document has can't enter, but needs its clean count elsewhere
            keys += [k for k, n in seen[0].items() if k not in seen[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array([seen[1][k] for k in keys], pa.int64()), pa.array([seen[0][k] for k in keys], pa.int64())], ["key", "toxic", "clean"])

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = toxic / (toxic + clean)
    keys = written(
        sample.select("text", "toxic").mapInArrow(count, "key string, toxic long, clean long")
        .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # The more keys there are, the more evidence one of them finds by chance.
    least = min(LEAST_EVIDENCE, 2 * math.log(max(keys.count(), 1)))
    rows = (
        keys.where((F.col("toxic") >= 5) & (F.col("toxic") > 3 * share * (F.col("toxic") + F.col("clean"))))
        .orderBy(F.desc(F.col("toxic") - 3 * share * (F.col("toxic") + F.col("clean"))), "key").limit(4 * LEXICON_SIZE).collect()
    )
    scored = sorted(((evidence(r.toxic, r.clean, toxic, clean), r.key, r) for r in rows), key=lambda x: (-x[0], x[1]))[:LEXICON_SIZE]
    return {key: math.log((r.toxic + 0.5) / (toxic + 1)) - math.log((r.clean + 0.5) / (clean + 1)) for found, key, r in scored if found >= least}


def _with_features(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    heads = frozenset(k[:4].rstrip("*") for k in lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                rows = [features(t or "", lexicon, heads) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(rows, pa.list_(pa.float64()))], [*keep, "dense"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, f"{kinds}, dense array<double>").withColumn("features", array_to_vector("dense"))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Add `score` (0 to 1) to the columns `keep` of `docs`, judged by `text` alone.

    `labelled` has doc_id, text and toxic (0 or 1; other values are ignored). The model learns from
    at most FIT_ROWS of its rows, picked by hash, with near copies counted once: three quarters fit
    the trees, the rest their calibration; where one of these parts lacks a class, all rows serve for
    both. Without both classes among them every score is 0. Where no word is tied to toxicity, the other
    features decide alone. At most LEXICON_SIZE words and stems enter the lexicon, those with most evidence.
    A null text counts as empty. Every row of `docs` is scored over its whole text.
    """
    # One document stands for its near copies: they mostly share the three smallest hashes of their words.
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    family = F.slice(F.array_sort(F.transform(words, lambda w: F.xxhash64(w))), 1, 3)
    sample = written(
        labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .withColumn("family", family).dropDuplicates(["family", "toxic"])
    )
    if sample.select("toxic").distinct().count() < 2:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    lexicon = _lexicon(sample)
    rows = written(_with_features(sample, lexicon, ["doc_id", "toxic"]).drop("features")).coalesce(2)
    rows = rows.withColumn("features", array_to_vector("dense")).withColumn("label", F.col("toxic").cast("double"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    both = rows.groupBy(calibrates, "toxic").count().count() == 4
    learns, judges = (~calibrates, calibrates) if both else (F.lit(True), F.lit(True))
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows.where(learns))
    probability = vector_to_array("probability")[1]
    judged = trees.transform(rows.where(judges)).select("label", probability.alias("raw"))
    steps = IsotonicRegression(featuresCol="raw").fit(judged)
    judged = trees.transform(_with_features(docs, lexicon, keep)).select(*keep, probability.alias("raw"))
    scored = steps.transform(judged)
    # The steps of the calibration tie many rows; a thousandth of the trees' own score keeps their order.
    return scored.select(*keep, (F.lit(0.999) * F.col("prediction") + F.lit(0.001) * F.col("raw")).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, text, toxic) of at most FIT_ROWS labelled documents for which `learns` holds."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(learns)
    few = known.orderBy(F.xxhash64("doc_id")).limit(FIT_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")

"""The draw equals a plain computation over a handful of texts. All texts are made up for the test."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tablescope.llm.importance import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TARGET = ["The boiling point of water; THE melting point of ice.", None, "", "Ünïcode wörds 漢字"]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, least_words, longest, buckets, seed):
    count = lambda texts: Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])
    s, t = count(text for _, text in docs), count(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows, eligible = {}, []
    for key, text in docs:
        words, found = features(text, longest)
        weight = math.floor(sum(gain(zlib.crc32(f.encode()) % buckets) for f in found) / len(found)) if found else 0
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if len(words) >= least_words:
            eligible.append((-score, key))
    for rank, (_, key) in enumerate(sorted(eligible)[: len(eligible) * percent // 100]):
        rows[key][3] = rank + 1
    return rows


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 50, 40), (2, 1, 100)])
def test_draw_equals_a_plain_computation(spark, longest, buckets, percent):
    texts = [None, "", "...", "water ICE", "a_b-c9 D'e", "漢字 wörds\x00x", "point of water " * 3000]
    docs = list(enumerate(texts + [f"the point {k} of {'ice' if k % 3 else 'steam'} is {k * k} " * (k % 5) for k in range(60)]))
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, words string").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resample(frame, target, percent=percent, least_words=5, longest=longest, buckets=buckets)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == plain_draw(docs, TARGET, percent, 5, longest, buckets, 2024)


def test_documents_like_the_target_are_drawn(spark):
    docs = spark.createDataFrame([(k, ("stars orbit galaxies " if k % 10 == 0 else "buy cheap shoes ") * 10) for k in range(1000)], "doc_id long, text string")
    target = spark.createDataFrame([("stars and galaxies orbit",)], "text string")
    drawn = resample(docs, target).filter("rank is not null").collect()
    # a tenth of all documents is like the target, but most of those drawn are
    assert len(drawn) == 100 and sum(r.doc_id % 10 == 0 for r in drawn) > 50


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "same text here")] * 3 + [(2, "other")], "doc_id long, text string")
    nothing = docs.limit(0)
    assert resample(nothing, docs).count() == 0
    found = resample(docs, nothing, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert len({(r.weight, r.score) for r in found if r.doc_id == 1}) == 1

"""The stages of the corpus pipeline, each on rows that must stay and rows that must go. All texts and numbers are made up for the test."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

WORDS = {
    "en": "the river and old bridge were quiet while three children walked home with their mother after school through falling snow",
    "fr": "la rivière et le vieux pont étaient calmes pendant que trois enfants rentraient avec leur mère après école sous neige qui tombait",
    "de": "der fluss und die alte brücke waren ruhig während drei kinder nach der schule mit ihrer mutter durch fallenden schnee gingen",
}
LICENCE = "This work is licensed under the Example Public License, version 3. All rights reserved."
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(lang, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(k, t, lang, "web", None if t is None else len(t)) for k, (t, lang) in texts.items()], COLUMNS).repartition(4)


LABELLED = {1000 + 100 * n + k: (prose(lang, 120, 100 * n + k), lang) for n, lang in enumerate(WORDS) for k in range(40)}
TEST_ITEM = "a benchmark asks how many moons of the ninth invented planet can be seen from its second ocean at noon"


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_clean_texts_stay_whatever_their_language(spark):
    stay = {
        1: (prose("de", 14, 1) + ". " + LICENCE, None), 2: (prose("fr", 60, 2) + " " + prose("en", 60, 3), None), 3: ("snow", None), 4: (prose("en", 13, 4).upper(), None),
        5: (prose("de", 300, 5), None),
    }
    go = {
        20: (None, None), 21: ("", "en"), 22: ("12 + 3 = 15 !", None), 23: ("все счастливые семьи похожи друг на друга каждая несчастливая семья несчастлива по своему " * 3, None),
        24: ("wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw są obdarzeni rozumem " * 3, None),
    }
    kept = pipeline.keep_known_languages(spark, frame(spark, LABELLED | stay | go), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert ids(kept) == set(LABELLED) | set(stay)


def test_one_of_each_group_of_copies_stays(spark):
    text = prose("en", 400, 9)
    docs = frame(spark, {3: (text, "en"), 1: (text, "en"), 2: (text + " snow", "en"), 7: (prose("en", 400, 8), "en")})
    assert ids(pipeline.drop_near_duplicates(spark, docs, "")) == {1, 7}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = LABELLED | {
        1: (None, None), 2: (LABELLED[1000][0], "en"), 3: (f"{TEST_ITEM} {TEST_ITEM}", "en"), 4: (prose("en", 50, 77) + " write to jo.doe@example.com or +1 (555) 010-9999", "en"),
        5: (prose("fr", 5000, 78), "fr"),
    }
    frame(spark, texts).write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([("q1", TEST_ITEM), ("q2", None)], "item_id string, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    return root


def test_sequences_hold_the_texts_that_passed(spark, folder):
    pieces, sequences = defaultdict(list), defaultdict(int)
    for p in pipeline.run(spark, folder).collect():
        assert len(p.ids) == p.length
        pieces[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 2048
    assert set(pieces) == set(LABELLED) - {1000} | {2, 4, 5}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = {k: tokenizer.decode([i for _, part in sorted(parts) for i in part][:-1]) for k, parts in pieces.items()}
    assert text[5] == prose("fr", 5000, 78)
    assert "jo.doe" not in text[4] and "010-9999" not in text[4] and text[4].startswith(prose("en", 50, 77))


def test_no_documents(spark, folder):
    docs = frame(spark, LABELLED).limit(0)
    for _, apply in pipeline.STAGES:
        assert apply(spark, docs, folder).count() == 0

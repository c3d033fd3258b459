"""Test passages found in training texts, against a plain search. All texts are made up for the test."""

import hashlib
import random
import re

from tablescope.llm.decontamination import contamination_report, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(docs, tests):
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, passage in tests:
            item = words(passage)
            m = min(13, len(item))
            for k in range(len(item) - m + 1) if item else ():
                for i in range(len(have) - m + 1):
                    if have[i : i + m] == item[k : k + m]:
                        hit |= set(range(i, i + m))
                        found.add(str(item_id))
        ids = ",".join(sorted(found))
        yield doc_id, len(have), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(have)


def rows():
    draw = random.Random(4)
    some = lambda n: " ".join(draw.choice(["the", "of", "Étage", "9", "x1", "and", "Ärger", "no"]) for _ in range(n))
    tests = [(k, some(n)) for k, n in enumerate([13, 14, 30, 12, 5, 60, 0, 1])] + [(8, None), (9, "..."), (2, "again, " + some(14))]
    tests[7] = (7, "unheard")
    docs = [(k, some(200) + "; " + (tests[k % 6][1] or "").upper() + "\n" + some(draw.randrange(80))) for k in range(30)]
    docs += [(30, None), (31, ""), (32, "!?"), (33, "Unheard"), (34, tests[2][1]), (35, tests[2][1]), (36, some(3000))]
    return docs, tests


def test_report_equals_plain_search(spark):
    docs, tests = rows()
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")).drop("hit_words")
    assert sorted(map(tuple, got.collect())) == sorted(plain_report(docs, tests))


def test_blocks_of_test_items_give_the_same_rows(spark):
    docs, tests = rows()
    frame = spark.createDataFrame([(d, t, "kept") for d, t in docs], "doc_id long, text string, hits string")
    tests = spark.createDataFrame(tests, "item_id long, text string")
    whole, parts = remove_contaminated(frame, tests), remove_contaminated(frame, tests, block_bytes=400)
    assert whole.columns == frame.columns
    assert sorted(whole.collect(), key=str) == sorted(parts.collect(), key=str)


def test_empty_tables(spark):
    docs, tests = rows()
    none = spark.createDataFrame([], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert remove_contaminated(frame, none).count() == len(docs)
    assert contamination_report(frame.limit(0), none).count() == 0

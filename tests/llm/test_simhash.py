"""Similarity fingerprints against a plain computation. All texts are made up for the test."""

import random
import re

import numpy as np
import xxhash

from tablescope.llm import simhash
from tablescope.llm.components import connected_components
from tablescope.llm.simhash import drop_near_duplicates, duplicate_report, golay_keys, print_links


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if group[j] > group[i] and bin(prints[i] ^ prints[j]).count("1") <= 2:
                    group[j] = group[i]
                    changed = True
    return group


def test_report_equals_plain_computation(spark):
    draw = random.Random(7)
    some = lambda n: [draw.choice(["Über", "the", "of", "x y", "A", "b.", "and"]) + str(draw.randrange(50)) for _ in range(n)]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c", "A  b\tc"]
    for _ in range(12):
        words = some(400)
        texts += [" ".join(words), " ".join(words)]
        for _ in range(4):
            words[draw.randrange(400)] = "changed"
            texts.append("\n".join(words))
    texts.append(" ".join(some(70_000)))
    got = {r[0]: r[1:] for r in duplicate_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = {k: plain_print(t) for k, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}


def test_codeword_keys_meet_within_two_bits():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    for a in range(0, 64, 3):
        for b in range(64):
            keys, other = golay_keys(prints[:5]), golay_keys(prints[:5] ^ np.uint64((1 << a) | (1 << b)))
            assert all(set(x) & set(y) for x, y in zip(keys, other))


def test_large_groups_find_the_same_components(spark, monkeypatch):
    draw = random.Random(1)
    base = [draw.getrandbits(63) for _ in range(3)]
    prints = {b ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for b in base for _ in range(60)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")

    def groups():
        found = {}
        for node, component in connected_components(print_links(frame)).collect():
            found.setdefault(component, set()).add(node)
        return sorted(map(sorted, found.values()))

    pairwise = groups()
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 5)
    assert groups() == pairwise


def test_first_document_of_each_group_stays_whole(spark):
    rows = [(3, "same text here now", "x"), (1, "same text here now", None), (2, "other words are here", "y"), (4, None, "z"), (5, "", "z")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r[0] for r in kept.collect()) == [1, 2, 4]
    assert drop_near_duplicates(kept.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(200)]
    star = [(1000, 1000 + k) for k in range(1, 150)] + [(1000, 1000), (1001, 1000)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert len({found[k] for k in range(201)}) == 1
    assert len({found[1000 + k] for k in range(150)}) == 1
    assert len(set(found.values())) == 2

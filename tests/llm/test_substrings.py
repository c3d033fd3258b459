"""Repeated passages against a plain count of all strings. All texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from tablescope.llm.substrings import remove_repeats


def plain(rows, length):
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield doc_id, len(text), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()


def texts():
    draw = random.Random(8)
    some = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [some(n) for n in (399, 398, 400, 401, 500, 900, 1500)]
    out = [None, "", "short", "short", "x" * 1000, "x" * 399, "ab" * 700]
    for _ in range(60):
        out.append("".join(draw.choice([some(draw.randrange(300)), draw.choice(passages)]) for _ in range(5)))
    base = some(2500)
    for _ in range(25):
        at = draw.randrange(2400)
        out.append(base[:at] + "#" * draw.randrange(3) + base[at + draw.randrange(3) :])
    return out + [base, base, some(400), passages[2]]


@pytest.mark.parametrize("length", [400, 90])
def test_removed_bytes_equal_a_plain_count(spark, length):
    rows = [(5 * k, t) for k, t in enumerate(texts())]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string").repartition(3)
    got = remove_repeats(frame, length=length)
    found = {r[0]: r for r in got.collect()}
    for expected in plain([(k, (t or "").encode()) for k, t in rows], length):
        row = found.pop(expected[0])
        assert tuple(row[:5]) == expected
        assert sum(s.end - s.start for s in row.removed) == row.n_removed and len(row.removed) == row.n_spans
    assert not found


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

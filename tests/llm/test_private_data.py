"""Personal data found by format and by model. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tablescope.llm.private_data import EXAMPLES, find_spans, masked, private_data_report, strict_spans, train

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, part):
    digits = [int(c) for c in part if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in part.split("."))
    if kind == "card":
        odd = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(odd) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return [(a, kinds[k], b) for a, k, b in sorted(found)]


def test_formats_equal_the_plain_patterns():
    draw = random.Random(2)
    pieces = ["a@b.c", "@", "x.y%z@", "-", ".", "+", "1", "255", "256", "0004", "4111111111111111", "4111 1111-1111 1111", " ", "é", "\n", "+49 (30) 555-0100", "10.0.0.1", "a", "00000000000000", "me+you@site-x.example.org"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 14)))
        assert strict_spans(text) == plain_spans(text), text


def test_model_learns_its_examples_and_finds_unseen_numbers():
    weights = train()
    plain = [re.sub(r"\[\w+:([^\]]+)\]", r"\1", line) for line in EXAMPLES.strip().splitlines()]
    marked = [line.count("[") > 0 for line in EXAMPLES.strip().splitlines()]
    found = find_spans(plain, weights)
    assert all(bool(f) if m else all(strict for *_, strict in f) for f, m in zip(found, marked))
    (span,) = find_spans(["please call 555-010-8861, or write"], weights)[0]
    assert span == (12, "phone", 24, False)
    assert find_spans(["in 2017 about 450 people", None, ""], weights) == [[], [], []]


def test_other_numbers_are_no_phone_numbers():
    # all numbers are made up for the test
    phones = ["you can phone 01 55 01 23 17 tonight", "my mobile: 07 31 55 01 94 thanks", "fax (040) 555 01 18", "contact 303 555 0112 for help"]
    others = ["your tracking number 415 555 0171 was scanned", "order number 303-555-0112 will arrive", "the parcel 020 5501 4420 is late", "ticket number 415-555-0199 was closed", "we sold 415 555 units"]
    weights = train()
    assert [text for text, spans in zip(phones, find_spans(phones, weights)) if [s[1] for s in spans] != ["phone"]] == []
    assert [text for text, spans in zip(others, find_spans(others, weights)) if spans] == []


def test_examples_hold_no_numbers_of_the_documents(data_root):
    texts = "\n".join(t or "" for t in pq.read_table(f"{data_root}/sf0.1/documents.parquet", columns=["text"])["text"].to_pylist())
    assert not [n for n in re.findall(r"[0-9]{12,}", EXAMPLES) if n in texts]


def test_report_and_mask(spark):
    rows = [(1, "é a@b.org and +1 (555) 010-0199.", "x"), (2, None, "x"), (3, "", None), (4, "1" * 300_000 + " @" * 5000, "x"), (5, "call 555-010-8861 now", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in private_data_report(frame).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 0, 0, 1)
    assert got[1].base_sha256 == hashlib.sha256(b"email:2:9,phone:14:31").hexdigest()
    assert got[2].spans == got[3].spans == got[4].spans == ""
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest() and got[5].spans == "phone:5:17"
    text = {r.doc_id: r.t for r in frame.select("doc_id", masked(frame).alias("t")).collect()}
    assert text[1] == "é [EMAIL] and [PHONE]." and text[5] == "call [PHONE] now"
    assert text[2] is None and text[3] == "" and text[4] == rows[3][1]
    assert private_data_report(frame.limit(0)).count() == 0

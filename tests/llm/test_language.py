"""Language identification on held-out rows. All texts are made up for the test."""

import random

import pyarrow as pa

from tablescope.llm.language import STRETCH, _automaton, _folded, fit, fit_languages, language_report, predict
from tablescope.llm.texts import text_bytes

PARTS = {"en": "the and ing of th er on wh", "fr": "le de é eau qu ent aux oi", "de": "der und sch ein ü ung ch ge"}


def texts(lang, n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS[lang].split()) + draw.choice(["", "", " ", ", "]) for _ in range(300)) for _ in range(n)]


def test_phrases_equal_plain_longest_matches():
    sample, text = texts("en", 1, 1)[0].lower(), texts("fr", 1, 2)[0] + " the and" * 20
    model = fit({"en": [sample]})
    plain = lambda t: _folded(*text_bytes(pa.array([t])))[0].tolist()
    known, symbols, phrases = plain(sample), plain(text), 0
    joined = "".join(map(chr, known))
    for low in range(0, len(symbols), STRETCH):
        part = "".join(map(chr, symbols[low : low + STRETCH]))
        while part:
            n = 1
            while n < len(part) and part[: n + 1] in joined:
                n += 1
            part = part[n:]
            phrases += 1
    bits = model.bits_per_letter(*text_bytes(pa.array([text])))[0, 0]
    assert round(bits * len(symbols) / model.bits[0]) == phrases


def test_automaton_knows_exactly_the_substrings():
    sequence = [0, 1, 0, 0, 1, 1, 0, 1]
    table = _automaton(sequence, 2)
    parts = {tuple(sequence[i:j]) for i in range(8) for j in range(i, 9)}
    for n in range(6):
        for code in range(1 << n):
            word, state = tuple(code >> k & 1 for k in range(n)), 0
            for symbol in word:
                state = table[state, symbol] if state >= 0 else -1
            assert (state >= 0) == (word in parts)


def test_held_out_rows_and_odd_texts(spark):
    rows = [(k * 3 + n, t, lang, "x") for n, lang in enumerate(PARTS) for k, t in enumerate(texts(lang, 40, n))]
    odd = [(1000, None, "en", None), (1001, "", None, None), (1002, "12 !?", "de", "x"), (1003, texts("de", 1, 9)[0] * 50, None, "x"), (1004, "漢字", None, None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found string")
    got = {r.doc_id: r for r in language_report(frame).collect()}
    assert len(got) == len(rows) + len(odd)
    assert any(r.held_out for r in got.values())
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labelled_rows(spark):
    frame = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = fit_languages(frame)
    assert frame.select(predict(spark, model).alias("p")).first().p.lang == "und"
    assert language_report(frame.limit(0)).count() == 0

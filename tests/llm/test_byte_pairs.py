"""Encoding gives the ids of the tokenizer whose file it reads, and decoding gives the text back. All texts are made up for the test."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tablescope.llm import byte_pairs
from tablescope.llm.byte_pairs import PairEncoder, decode, decoded_text, encoding_report, load_token_bytes, stretches, token_ids

ODD = [
    "", " ", "it's  we'll'd ''s", " \n\n  a\t b \n", "x² ½ Ⅷ 12٣", "<|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext", "漢字 é́   \x1c z\x85", "THE 'S 's",
    "🙂🙂 ok…", "a" * 3001, "aaaa aaa aa", "abab" * 500, "\r\n", "͸ new Ᲊ՘ letters \U0003347a1", "a b　 c", "one\x00two",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(path):
    return Tokenizer.from_file(path)


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    parts = ["a", "É", "'", "s", "ll", " ", "  ", "\n", "\t", "7", "²", "!", "　", "\x1d", "tion", "the", "<|endoftext|>", "漢"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(n)]


def test_ids_equal_the_tokenizer(path, plain, monkeypatch):
    texts = [*ODD, *random_texts(3000), None]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = PairEncoder(path)
    for _ in range(2):  # the second time all words are known
        ids, starts = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
    # small limits change how the work is cut, not what comes out
    for name, value in {"INDEX_BYTES": 5, "WORDS_AT_ONCE": 3, "WORDS_REMEMBERED": 50}.items():
        monkeypatch.setattr(byte_pairs, name, value)
    encoder = PairEncoder(path)
    for text, found in zip(texts[:400], want):
        assert encoder.encode([text])[0].tolist() == found
    assert encoder.encode([])[1].tolist() == [0]


def test_long_texts_are_cut_between_words(plain):
    for text in [*ODD, *random_texts(300), "word  by word " * 50]:
        parts = list(stretches(text, 7))
        assert "".join(parts) == text
        if "<|" not in text:
            assert sum((plain.encode(p, add_special_tokens=False).ids for p in parts), []) == plain.encode(text, add_special_tokens=False).ids


def test_cut_sequences_decode_like_the_tokenizer(path, plain):
    token_bytes = load_token_bytes(path)
    for text in ODD:
        ids = plain.encode(text, add_special_tokens=False).ids
        for cut in range(min(len(ids), 12)):
            assert decode(ids[cut:], token_bytes) == plain.decode(ids[cut:], skip_special_tokens=False)


def test_report_gives_every_document_its_digests(spark, plain):
    texts = [None, *ODD, "same text", "same text", "word " * 9000]
    frame = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    rows = {r.doc_id: r for r in encoding_report(frame).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoding_report(frame.limit(0)).count() == 0


def test_columns_encode_and_decode(spark, path):
    frame = spark.createDataFrame([("ab cd",), (None,)], "text string")
    ids = frame.select("text", token_ids("text", path).alias("ids"))
    assert [r.back for r in ids.select(decoded_text("ids", path).alias("back")).collect()] == ["ab cd", ""]
    empty = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in empty.select(decoded_text("ids", path)).collect()] == ["", ""]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        PairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

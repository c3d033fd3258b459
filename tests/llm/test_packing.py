"""Packing keeps every token once, with full windows. All texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescope.llm.packing import load_encoder, pack, pack_documents, packing_report

ODD = ["it's  we'll'd ''s", " \n\n  a\t b \n", "x² ½ Ⅷ 12٣", "<|endoftext|> a", "漢字 é́   \x1c z\x85", "THE 'S 's", "🙂🙂 ok…", "a" * 3000, "\r\n"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer(tokenizer_path):
    draw = random.Random(1)
    encoder, plain = load_encoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    texts = ODD + ["".join(draw.choice(["a", "É", "'", "s", "ll", " ", "  ", "\n", "\t", "7", "²", "!", "　", "\x1d"]) for _ in range(20)) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(4))
def test_windows_are_full(seed):
    draw = np.random.default_rng(seed)
    lengths = draw.integers(1, [50, 700, 5000, 3][seed], 3000)
    lengths[:1000] = lengths[0]
    sizes, parts = defaultdict(int), defaultdict(list)
    for doc, start, length, sequence, offset in sorted(pack(lengths, 256), key=lambda p: p[3:]):
        assert offset == sizes[sequence] and length > 0
        sizes[sequence] += length
        parts[doc].append((start, length))
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(n == 256 or n < 256 and n & (n - 1) == 0 for n in sizes.values())
    assert sum(n < 256 for n in sizes.values()) <= 8
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(parts[doc]):
            assert start == at
            at += length
        assert at == n


def test_pieces_hold_the_ids_of_their_documents(spark, tokenizer_path):
    texts = [None, "", *ODD, "same text", "same text", "word " * 9000]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    plain = Tokenizer.from_file(tokenizer_path)
    tokens = {k: np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in enumerate(texts)}
    for found in (packing_report(frame), pack_documents(frame, tokenizer_path, block_tokens=100)):
        filled, covered = defaultdict(list), defaultdict(int)
        for p in found.collect():
            assert zlib.crc32(tokens[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
            assert p.doc_tokens == len(tokens[p.doc_id])
            filled[p.sequence_id].append((p.offset, p.length))
            covered[p.doc_id] += p.length
        assert covered == {k: len(t) for k, t in tokens.items()}
        for pieces in filled.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing_report(frame.limit(0)).count() == 0


def test_very_long_white_space(spark, tokenizer_path):
    text = "a" + " " * 1_500_000 + "b"
    ids = Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids + [1]
    frame = spark.createDataFrame([(1, "short"), (2, "a")], "doc_id long, text string")
    frame = frame.selectExpr("doc_id", "if(doc_id = 2, concat('a', repeat(' ', 1500000), 'b'), text) as text")
    found = pack_documents(frame, tokenizer_path, with_ids=True).where("doc_id = 2").orderBy("start").collect()
    assert [i for piece in found for i in piece.ids] == ids

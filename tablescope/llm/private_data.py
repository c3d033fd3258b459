"""Find and mask personal data: e-mail addresses, network addresses, payment cards, phone numbers.

Strict formats are found by pattern and checked (address parts, card check digit, digit count).
A linear-chain conditional random field adds numbers written in other ways, such as phone
numbers without a country code. It reads only the shape of a word and its neighbours, is
trained on the small table ``EXAMPLES`` and decodes by the Viterbi algorithm, many stretches of
text at a time. It reads every stretch around a word that holds a digit; words further away
cannot be part of a span it adds. Spans found by pattern always stay; an added span never
overlaps one.

Positions count code points, the end is exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,strict:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
#: How many words around one with a digit are read with it.
REACH = 2
#: How many digits a telephone number may have, with or without area and country.
PHONE_DIGITS = range(7, 16)

#: Training rows, all made up: spans are marked as [kind:text].
EXAMPLES = """
call me at [phone:555-010-2233] after six
phone [phone:(555) 010-7788] or write
tel. [phone:020 7946 0123] ask for sales
tel [phone:555.010.9944]
mobile: [phone:0170 5550123] thanks
his number is [phone:555-010-4471]. he is out
fax [phone:(030) 555 01 77], office hours
ring [phone:01 45 55 01 22] in the evening
contact [phone:555 010 3344] for details
my phone number: [phone:(212) 555-0187]
reach us on [phone:0800 555 0199] any day
appelez le [phone:04 91 55 01 83] demain
telefon [phone:089 5550142] oder schreiben
llame al [phone:91 555 01 36] por la tarde
call [phone:555-0134] now
phone [phone:04 55 01 28 16] or come by
phone: [phone:02 55 01 93 40]
call [phone:05 55 01 62 09] after lunch
mobile [phone:07 55 01 37 84] is best
telephone [phone:03 55 01 70 52], ask for me
my number is [phone:06 55 01 15 38]
please phone [phone:08 55 01 46 71] tonight
you may phone [phone:09 55 01 82 13] tomorrow
ring [phone:0555 010 4417] at noon
ring [phone:0205 550 1138] today
or [phone:(555)010-6612] today
address [ip:2001:db8::8a2e:370:7334] was blocked
login from [ip:2001:db8:85a3::7334] at noon
host [ip:fe80::1ff:fe23:4567:890a] is down
card ending [card:**** **** **** 0010] expires soon
card [card:XXXX-XXXX-XXXX-0003] was charged
paid by visa [card:xxxxxxxxxxxx4242] today
the word 44316791121221564 of it
number 1592434375898243. and then
81586761781035802 that is all
on 359474402537 was the
for a 919517553590 more
key 9433066815541627 was the
with 6862917841583320 and on
a 6894951923202 in the text
6260181590830166
2318609139099603 was found
it ends with 1824628194821993
618190937865797, as before
see 64323194875749.
2186252760189
then 65597971147104974 came
750752917034 and more
in 2019 there were 340 people
on 2021-03-14 the price was 19.99 per unit
order 100234 shipped on 12/04/2022
version 2.10.4 of the program
the year 1984 and page 112
between 10 and 20 percent of 3,500 cases
chapter 3, section 4.2
isbn 978-3-16-148410-0 second edition
token = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c"
hash 5d41402abc4b2a76b9719d911017c592 matches
it costs 1,250.00 in total
from 9:30 to 17:45 on weekdays
room 204, floor 2
see figure 12 and table 7
id 8837261 status 200
about 1000000 rows in 12 files
1990-1995 and 2001-2003
route 66 is 3940 km long
a 16 by 9 screen, 1920x1080
serial ab12-cd34-ef56
invoice 2023-00417 dated 03.05.2023
score 3-2 after 90 minutes
10909652468916$$$ and %%% more
19 20 21 22 23 24 25
0.25 0.50 0.75 1.00
section 12.4.1.7.3 applies
tracking number 555 010 7261 is on its way
tracking 4410 5501 9937 left the depot
track parcel 555-013-8820 here
parcel 020 5501 4417 arrives today
shipment 555-017-3942 was delayed
order 555-014-6093 has shipped
order number 555-018-2257 was paid
order no. 0550 155 0193 is ready
your order 212 555 0164 is packed
invoice number 555-011-9046 is due
invoice 030 555 0128 was sent
ticket 555-019-4431 is closed
case number 555-016-7508 was opened
reference 0170 5550 188 in your letter
article number 555 012 3390 is sold out
serial number 555-015-8812 on the back
account number 555 0177 2043 at the bank
customer number 089 5550 162
born 1961 in a town of 2300
"""


def _passes(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans of the fixed formats as (start, kind, end), in order of start and then kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _name_start(text, at, after), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            after = domain.end()
            found.append((start, 0, after))
        at = text.find("@", max(at + 1, after))
    for chunk in _DOTTED.finditer(text):
        parts, start = chunk[0].split("."), chunk.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k : k + 4])) + 3
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts[k : k + 4])):
                found.append((start, 1, end))
            start = end + 1
    for chunk in _SPACED.finditer(text):
        if 14 <= chunk.end() - chunk.start() <= 37:
            digits = chunk[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes(digits):
                found.append((chunk.start(), 2, chunk.end()))
    if "+" in text:
        for chunk in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in chunk[0]) <= 15:
                found.append((chunk.start(), 3, chunk.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _name_start(text: str, at: int, after: int) -> int:
    """Where the run of characters that an e-mail name may have begins, before position ``at``."""
    while at > after and (text[at - 1] in "._%+-" or text[at - 1].isascii() and text[at - 1].isalnum()):
        at -= 1
    return at


def _shape(word: str) -> tuple[int, ...]:
    """Small numbers that describe a word, one per feature."""
    digits = sum(map(str.isdigit, word))
    letters = sum(map(str.isalpha, word))
    marks = sum(1 << k for k, c in enumerate(".-:/(") if c in word.strip(".,;:"))
    cue = sum(map(ord, word.lower().strip(".:,"))) % 61 if not digits else 61
    return min(digits, 20), min(len(word), 24), marks, (letters > 0) + 2 * (letters > 6), cue


_SIZES = (21, 25, 32, 4, 62)
_OFFSETS = np.cumsum([0, *_SIZES])[:-1]
#: The words before and after count by the same features, with weights of their own.
_AROUND = 2 * REACH + 1
_WIDTH = sum(_SIZES)


def _features(shapes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each position of padded sequences the features of the words around it; the last index is none."""
    n, steps = shapes.shape[:2]
    inside = np.arange(steps) < lengths[:, None]
    own = np.where(inside[:, :, None], shapes + _OFFSETS, -1)
    padded = np.pad(own, ((0, 0), (REACH, REACH), (0, 0)), constant_values=-1)
    around = [np.where(padded[:, k : k + steps] >= 0, padded[:, k : k + steps] + k * _WIDTH, _AROUND * _WIDTH) for k in range(_AROUND)]
    return np.concatenate(around, axis=2)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _sequences(rows: list[list[tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, rows)))
    shapes = np.zeros((len(rows), lengths.max(), len(_SIZES)), np.int64)
    for k, row in enumerate(rows):
        shapes[k, : len(row)] = row
    return shapes, lengths


def _labelled(examples: str) -> tuple[list, list]:
    rows, labels = [], []
    for line in filter(None, examples.splitlines()):
        words, tags = [], []
        for kind, marked, plain in re.findall(r"\[(\w+):([^\]]+)\]\S*|(\S+)", line):
            part = (marked or plain).split()
            words += part
            tags += [KINDS.index(kind) + 1 if kind else 0] * len(part)
        rows.append([_shape(w) for w in words])
        labels.append(tags)
    return rows, labels


@cache
def train(examples: str = EXAMPLES, rounds: int = 250, shrink: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Word and transition weights that make the labels of the examples most likely."""
    rows, labels = _labelled(examples)
    shapes, lengths = _sequences(rows)
    features, tags, n = _features(shapes, lengths), len(KINDS) + 1, len(rows)
    steps = features.shape[1]
    truth = np.zeros((n, steps), np.int64)
    for k, row in enumerate(labels):
        truth[k, : len(row)] = row
    inside = np.arange(steps) < lengths[:, None]
    weights = [np.zeros((_AROUND * _WIDTH + 1, tags)), np.zeros((tags, tags))]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, rounds + 1):
        emit, move = weights[0][features].sum(axis=2) * inside[:, :, None], weights[1]
        forward, backward = np.zeros((n, steps, tags)), np.zeros((n, steps, tags))
        forward[:, 0] = emit[:, 0]
        for t in range(1, steps):
            reached = _log_sum(forward[:, t - 1, :, None] + move, 1) + emit[:, t]
            forward[:, t] = np.where(inside[:, t, None], reached, forward[:, t - 1])
        for t in range(steps - 2, -1, -1):
            rest = _log_sum(move + (emit[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(inside[:, t + 1, None], rest, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        error = (np.exp(forward + backward - total) - np.eye(tags)[truth]) * inside[:, :, None]
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], features, np.repeat(error[:, :, None], features.shape[2], axis=2))
        slopes[0][-1] = 0
        both = np.exp(forward[:, :-1, :, None] + move + (emit[:, 1:] + backward[:, 1:])[:, :, None] - total[..., None]) * inside[:, 1:, None, None]
        slopes[1] = both.sum(axis=(0, 1))
        np.add.at(slopes[1], (truth[:, :-1][inside[:, 1:]], truth[:, 1:][inside[:, 1:]]), -1)
        for k, slope in enumerate(slopes):
            slope = slope + shrink * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            weights[k] = weights[k] - 0.1 * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(spread[k] / (1 - 0.99**turn)) + 1e-8)
    return weights[0], weights[1]


def decode(rows: list[list[tuple[int, ...]]], weights: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The most likely label of every word, for stretches of similar length together."""
    out: list = [None] * len(rows)
    order = sorted(range(len(rows)), key=lambda k: len(rows[k]))
    while order:
        longest = len(rows[order[-1]])
        part = order[-max(1, 20_000 // longest) :]
        order = order[: -len(part)]
        shapes, lengths = _sequences([rows[k] for k in part])
        emit = weights[0][_features(shapes, lengths)].sum(axis=2)
        best, back = emit[:, 0], np.zeros((longest, len(part), len(KINDS) + 1), np.int64)
        for t in range(1, longest):
            ways = best[:, :, None] + weights[1]
            live = (t < lengths)[:, None]
            back[t] = np.where(live, ways.argmax(axis=1), np.arange(len(KINDS) + 1))
            best = np.where(live, ways.max(axis=1) + emit[:, t], best)
        label = best.argmax(axis=1)
        path = np.zeros((longest, len(part)), np.int64)
        for t in range(longest - 1, -1, -1):
            path[t] = label
            label = back[t, np.arange(len(part)), label]
        for k, row in enumerate(part):
            out[row] = path[: lengths[k], k]
    return out


_HAS_DIGIT = re.compile(r"[0-9]")


def _stretches(text: str) -> list[list[re.Match]]:
    """Words within reach of one that holds a digit, neighbours together."""
    out: list[list[re.Match]] = []
    done = 0
    digit = _HAS_DIGIT.search(text)
    while digit:
        low = digit.start()
        for _ in range(REACH + 1):
            while low > done and text[low - 1].isspace():
                low -= 1
            while low > done and not text[low - 1].isspace():
                low -= 1
        words, left = [], REACH
        for word in _WORD.finditer(text, low):
            words.append(word)
            done = word.end()
            if done > digit.start():
                left = REACH if _HAS_DIGIT.search(word[0]) else left - 1
                if left < 0:
                    break
        out.append(words)
        digit = _HAS_DIGIT.search(text, done)
    return out


def find_spans(texts: list[str | None], weights: tuple[np.ndarray, np.ndarray]) -> list[list[tuple[int, str, int, bool]]]:
    """Spans of each text as (start, kind, end, strict), in order."""
    found, where, rows = [], [], []
    for k, text in enumerate(texts):
        found.append([(*span, True) for span in strict_spans(text)] if text else [])
        for words in _stretches(text) if text else ():
            where.append((k, words))
            rows.append([_shape(w[0]) for w in words])
    for (k, words), labels in zip(where, decode(rows, weights)):
        for first, last in _label_runs(labels):
            low, high = words[first].start(), words[last].end()
            part = texts[k][low:high]
            low += len(part) - len(part.lstrip("\"'<[{,;:.=#$%&!?"))
            high -= len(part) - len(part.rstrip("\"'>]},;:.=#$%&!?"))
            digits = sum(map(str.isdigit, texts[k][low:high]))
            if KINDS[labels[first] - 1] == "phone" and digits not in PHONE_DIGITS:
                continue
            if low < high and all(high <= s[0] or low >= s[2] for s in found[k]) and _HAS_DIGIT.search(texts[k], low, high):
                found[k].append((low, KINDS[labels[first] - 1], high, False))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))) for spans in found]


def _label_runs(labels: np.ndarray):
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
    return [(a, b - 1) for a, b in zip(cuts, cuts[1:]) if a < b and labels[a]]


def private_spans(docs: DataFrame, text: str = "text") -> Column:
    """All personal data of a text column, as an array of (kind, start, end, strict)."""
    sent = docs.sparkSession.sparkContext.broadcast(train())

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        found = find_spans(texts.to_pylist(), sent.value)
        return pa.array([[{"kind": k, "start": a, "end": b, "strict": s} for a, k, b, s in row] for row in found], kind)

    return spans(F.col(text))


def masked(docs: DataFrame, text: str = "text") -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null."""
    sent = docs.sparkSession.sparkContext.broadcast(train())

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        texts, out = texts.to_pylist(), []
        for text, spans in zip(texts, find_spans(texts, sent.value)):
            parts, at = [], 0
            for start, kind, end, _ in spans:
                if end > at:
                    parts += [text[at : max(at, start)], f"[{kind.upper()}]"]
                    at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(F.col(text))


def private_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: strict spans counted by kind, their digest, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = docs.select("doc_id", private_spans(docs).alias("spans"))
    strict = F.filter("spans", lambda s: s["strict"])
    of_kind = lambda kind: F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

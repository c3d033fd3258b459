"""Language of a text by cross-parsing it with labelled text of each language.

For each language a suffix automaton holds every substring of a bounded sample of labelled
text. A text is cut greedily into phrases, each the longest match from where the last one
ended. Text in a language's own words needs few phrases; the language that needs the fewest,
after allowing for the size of its sample, wins.

Only letters count: case is folded and everything between words becomes one separator. Long
texts are parsed in stretches of ``STRETCH`` symbols side by side, so that whole texts are read
at the speed of array operations. Null texts and texts without a letter are ``und`` with score 0; on
a tie the first language in alphabetical order wins; without labelled rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablescope.llm.texts import row_runs, text_bytes

UNDETERMINED = "und"
STRETCH = 256
CODE_POINTS = 0x110000


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter by code point; zero for all other characters."""
    chars = map(chr, range(CODE_POINTS))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), np.int32, CODE_POINTS)


def _folded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single zeros between words, and the row of each."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    letters = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    row = np.searchsorted(starts, heads, "right") - 1
    keep = letters > 0
    keep[1:] |= keep[:-1] & (row[1:] == row[:-1])
    return letters[keep], row[keep]


def _words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each row, counted by the spaces and line ends between them."""
    gaps = np.append(0, np.cumsum((data == 32) | (data == 10), dtype=np.int32))
    return np.where(np.diff(starts) > 0, np.diff(gaps[starts]) + 1, 0).astype(np.int64)


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a sequence; state 0 is the start, -1 means no such substring."""
    links, lengths, steps, last = [-1], [0], [{}], 0
    for symbol in symbols:
        state = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = steps[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[state] = links[target] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = links[at]
        last = state
    table = np.full((len(steps), width), -1, np.int32)
    for state, step in enumerate(steps):
        table[state, list(step)] = list(step.values())
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    #: Sorted letters that the labelled texts use; the first is the separator.
    alphabet: np.ndarray
    #: Transitions of all automata, one below the other; the last state has none and is where a phrase begins.
    steps: np.ndarray
    starts: np.ndarray
    #: Bits that one phrase costs, by language.
    bits: np.ndarray
    #: Bits per letter that a labelled text typically costs in the best of the other languages.
    foreign: float = np.inf

    def bits_per_letter(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each row and language the bits per symbol; infinite for rows without a letter."""
        letters, row = _folded(data, starts)
        rows, other = len(starts) - 1, len(self.alphabet)
        if not len(letters) or not self.languages:
            return np.full((rows, max(1, len(self.languages))), np.inf)
        code = np.searchsorted(self.alphabet, letters)
        code[self.alphabet[np.minimum(code, other - 1)] != letters] = other
        count = np.bincount(row, minlength=rows)
        lanes = -(-count // STRETCH)
        within = np.arange(len(code)) - (np.cumsum(count) - count)[row]
        lane = (np.cumsum(lanes) - lanes)[row] + within // STRETCH
        grid = np.full((STRETCH, lanes.sum()), other + 1, np.int64)
        grid[within % STRETCH, lane] = code
        nowhere, width, flat = len(self.steps) - 1, self.steps.shape[1], self.steps.ravel()
        first = np.where(self.steps[self.starts] < 0, nowhere, self.steps[self.starts])
        state = np.full((len(self.languages), grid.shape[1]), nowhere)
        phrases = np.zeros(state.shape, np.int32)
        for symbols in grid:
            to = flat[state * width + symbols]
            ended = to < 0
            phrases += ended
            state = np.where(ended, first[:, symbols], to)
        totals = np.zeros((len(self.languages), rows))
        owner = np.repeat(np.arange(rows), lanes)
        for k in range(len(self.languages)):
            totals[k] = np.bincount(owner, phrases[k], minlength=rows)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(count[:, None] > 0, totals.T * self.bits / count[:, None], np.inf)


def _spread(texts: list[np.ndarray], letters: int) -> np.ndarray:
    """At most ``letters`` symbols with an equal share of every text; what short texts leave goes to longer ones."""
    kept, left = [], letters
    for k, symbols in enumerate(sorted(texts, key=len)):
        kept.append(symbols[: left // (len(texts) - k)])
        left -= len(kept[-1])
    return np.concatenate(kept)


def fit(samples: dict[str, list[str]], letters: int = 16_000) -> LanguageModel:
    """A model from labelled texts, of which at most ``letters`` symbols per language are used."""
    folded = {}
    for language in sorted(samples):
        symbols = _spread([_folded(*text_bytes(pa.array([text + " "], pa.large_string())))[0] for text in samples[language]], letters)
        if (symbols > 0).any():
            folded[language] = symbols
    alphabet = np.unique(np.concatenate([np.zeros(1, np.int32), *folded.values()]))
    width, tables, starts = len(alphabet) + 2, [], [0]
    for symbols in folded.values():
        table = _automaton(np.searchsorted(alphabet, symbols).tolist(), width)
        table[:, -1] = np.arange(len(table))  # filler at the end of a stretch changes nothing
        tables.append(np.where(table >= 0, table + starts[-1], -1))
        starts.append(starts[-1] + len(table))
    nowhere = np.full((1, width), -1, np.int32)
    nowhere[0, -1] = starts[-1]
    steps = np.concatenate([*tables, nowhere])
    bits = np.array([np.log2(len(s) * len(alphabet)) for s in folded.values()])
    model = LanguageModel(list(folded), alphabet, steps, np.array(starts[:-1], np.int64), bits)
    if len(folded) > 1:
        costs = [np.delete(model.bits_per_letter(*text_bytes(pa.array(samples[language], pa.large_string()))), k, axis=1).min(axis=1) for k, language in enumerate(folded)]
        costs = np.concatenate(costs)
        model.foreign = float(np.median(costs[np.isfinite(costs)]))
    return model


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = 60, letters: int = 16_000) -> LanguageModel:
    """A model from ``texts`` labelled rows of each language, those whose ids hash lowest.

    Only fitting is bounded: it takes at most ``letters`` letters of each language, and looks no further than as many characters into a text.
    """
    order = Window.partitionBy("lang").orderBy("hash", "id")
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("hash")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= texts)
    rows = labelled.select(F.col(doc_id).alias("id"), F.left(F.col(text), F.lit(letters)).alias("text")).join(F.broadcast(chosen), "id").orderBy("lang", "rank").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return fit(samples, letters)


def predict(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """``struct<lang, score, bits, words>`` of a text column; bits per letter tell how strange the text is to its language."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,bits:double,words:bigint>")
    def languages(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        words = np.concatenate([np.zeros(0, np.int64), *(_words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for a, b in row_runs(starts))])
        parts = [sent.value.bits_per_letter(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for a, b in row_runs(starts, 1 << 19)]
        bits = np.concatenate(parts) if parts else np.zeros((0, 1))
        best, least = bits.argmin(axis=1), bits.min(axis=1)
        known = np.isfinite(least)
        with np.errstate(invalid="ignore"):
            score = np.where(known, 1 / np.exp2(8 * (least[:, None] - bits)).sum(axis=1), 0.0)
        names = np.array([*sent.value.languages, UNDETERMINED], object)[np.where(known, best, -1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(np.where(known, least, 0.0)), pa.array(words)], ["lang", "score", "bits", "words"])

    return languages(F.col(text))


def in_no_language(found: str, model: LanguageModel, short: int = 12) -> Column:
    """Whether a text is in none of the learned languages.

    That is a text without letters, or one that costs more than labelled texts do in a language that is not
    theirs. A text that mixes learned languages, or ends in a notice in another one, costs less. The cost says
    little about a text of under ``short`` words, so those are only dropped if they have no letters.
    """
    strange = F.col(f"{found}.bits") > model.foreign
    return (F.col(f"{found}.lang") == UNDETERMINED) | (strange & (F.col(f"{found}.words") >= short))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, never used for fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document: whether it was kept from fitting, its predicted language and a score from 0 to 1."""
    model = fit_languages(docs.filter(~held_out()))
    found = docs.select("doc_id", predict(docs.sparkSession, model).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.bits")

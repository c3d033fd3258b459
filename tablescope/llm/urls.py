"""Decide by its address whether a page may enter the corpus.

Rules name a host and the start of a path; they fit the host and all its subdomains, and the
longest fitting rule decides. Every other address is judged by its words: names run together
("freecasinobets") are split by a unigram Viterbi search, and a multinomial naive Bayes
model scores the words of host and path. It is trained on the small table ``EXAMPLES``. The search
weighs those words and, if given, all words of the pages, so that a labelled word is not
seen within a longer word that the table lacks ("win" in "window").

An address that is null or has no ``://`` has an empty host and path, fits no rule, has no
words and is allowed, like any other without known words. Equally long rules go by alphabet.
Page ids must be unique.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.staging import stage

BLOCK, ALLOW = "block", "allow"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: Training rows: the words of host names and paths, made up for this purpose.
EXAMPLES = {
    BLOCK: """casino bonus; online casino; bets today; sports betting; poker bonus; slots jackpot; win big; place bets; bet now;
        jackpot; roulette win; pills online; buy viagra; cheap meds; diet pills; weight loss fast; link farm; seo links; comment spam; bulk spam;
        buy links; ad tracker; track clicks; click ads; pop ads; banner ads; adult cams; live sex; sex chat; porn tube;
        xxx video; hot escorts; payday loans; fast loans; cash fast; easy money; crypto double; free iphone; free gift cards; win prizes;
        replica watches; cheap replica; cracked software; keygen crack; free followers; warez download; torrent crack; get rich; fake bags;
        gambling; gamble; gambler; lottery; lotto; bingo; blackjack; baccarat; keno; wager; bookmaker; bookie; betting odds; sweepstakes; raffle; scratchcards;
        lottery winner; lotto jackpot; gambling bonus; spins; slot machines; verify account; account suspended; confirm password; password reset verify;
        signin verify; login verify; unlock account; secure login update; wallet verify; wallet recovery phrase; verify bank account; verify my identity; bank login confirm;
        refund claim; claim reward; claim prize; phishing;
        cialis; xanax; tramadol; steroids; no prescription; nude; naked; erotic; webcam girls; hookup; milf; fetish; escort; camgirls;
        malware; spyware; botnet; hacked accounts; cheats; serial keys; counterfeit; fake passports; fake diplomas; forex signals; airdrop; ponzi; miracle cure;
        sportsbook; sportsbook odds; bookmakers; poker room; pokies; pokies bonus; darknet; darknet shop; darknet vendors; dark web market; stolen cards; carding; hot girls; hot singles; singles near you; girls near me;
        hot babes; sexy girls; discount pills; discount viagra; discount meds; cheap pharma; pharma pills; opioids; ransomware; ransomware kit; ransom; pay ransom; exploit kit; phishing kit; keylogger; trojan; ddos; booter; stresser;
        essay mill; buy essays; buy backlinks; backlinks; get followers; instant loans; credit loans; quick cash; cash advance; earn cash; double your money; pyramid scheme""",
    ALLOW: """city news; daily news; world report; science blog; travel blog; food blog; book review; film review; open source;
        software docs; user guide; public library; local history; art museum; high school; state university; health service; weather report;
        garden club; music lessons; photo album; football club; sports news; research papers; free software; free library; online course;
        online library; live music; online shop; track and field; farm museum; farm shop; video lessons; home page; about us; contact;
        article; archive; recipes; maps; events calendar; jobs; forum; wiki; help center; press; garden tools; hot springs; money museum;
        account; account help; my account; login; login page; signin; password help; reset; update; updates; security updates; secure; savings bank; wallet;
        machines; machine tools; keys; girls school; phrase book; prescription; pharmacy; hospital; medicine; doctors; clinic; cure; refund policy; claim form;
        reward; prize; nobel prize; winner; signals; passports; diplomas; recovery; church; travel guide; hotel; railway; theatre; kitchen; bakery; village;
        children; parents; teachers; engineering; physics; biology; chemistry; mathematics; law; government; parliament; election; council; charity; volunteers;
        sex education; sex differences; sexual health; adult education; adult learners; adult literacy; literacy; education; cash flow; cashflow; petty cash; accounting; bookkeeping; audit;
        credit union; student loans; loans and grants; farmers market; student discount; pharma research; girls football; girls choir; singles tennis;
        schools near you; tool kit; drug policy; drug research; essay; essays; web design; dark matter; room; credit; mill""",
}
_PARTS = re.compile(r"[^\W\d_]+")
#: Parts of host names that say nothing about a site.
_COMMON = {"www", "com", "net", "org", "html", "htm", "php", "index", "http", "https"}
#: Longest word of the pages that a name may be split into.
LONGEST = 24


class UrlModel:
    def __init__(self, examples: dict[str, str], caution: float = 0.7):
        self.counts = {label: Counter(_PARTS.findall(text)) for label, text in examples.items()}
        self.words = sum(self.counts.values(), Counter())
        self.total, self.longest = self.words.total(), max(map(len, self.words))
        self.caution = caution
        self.split = cache(self._split)

    def _cost(self, word: str, seen: dict[str, float]) -> float:
        """Minus the log probability of a known word, half by the examples and half by its share of the pages' words."""
        share = self.words.get(word, 0) / self.total
        return -math.log(share if not seen else (share + seen.get(word, 0.0)) / 2)

    def _split(self, name: str, seen: dict[str, float] | None = None) -> tuple[str, ...]:
        """The likeliest words that make up a name. Unknown letters between known words stay one word."""
        seen = seen or {}
        longest = max(self.longest, LONGEST if seen else 0)
        best: list[tuple[float, int]] = [(0.0, 0)]
        unknown, since = math.inf, 0
        for end in range(1, len(name) + 1):
            # an unknown word either begins here or grows by one letter
            begin = best[end - 1][0] + math.log(self.total)
            unknown, since = min((unknown, since), (begin, end - 1))
            unknown += 2.5
            parts = ((k, name[k:end]) for k in range(max(0, end - longest), end))
            ways = [(best[k][0] + self._cost(part, seen), k) for k, part in parts if part in self.words or part in seen]
            best.append(min([*ways, (unknown, since)]))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return tuple(reversed(words))

    def evidence(self, name: str, seen: dict[str, float] | None = None) -> float:
        """What the words of a name add to the log odds that an address is unwanted."""
        odds = 0.0
        for word in self._split(name, seen) if seen or len(name) > 64 else self.split(name):
            if word in self.words:
                odds += math.log((self.counts[BLOCK][word] + 0.5) / (self.counts[BLOCK].total() + 0.5 * len(self.words)))
                odds -= math.log((self.counts[ALLOW][word] + 0.5) / (self.counts[ALLOW].total() + 0.5 * len(self.words)))
        return odds

    def probability(self, evidence: float) -> float:
        odds = math.log((1 - self.caution) / self.caution) + evidence
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def unwanted(self, host: str, path: str) -> float:
        """Probability that an address belongs to an unwanted site."""
        return self.probability(sum(map(self.evidence, address_names(host, path))))


def address_names(host: str, path: str) -> list[str]:
    """The runs of letters in an address that may say something about its site."""
    return [p for p in _PARTS.findall(f"{host}/{path}".lower()) if p not in _COMMON]


@cache
def _model() -> UrlModel:
    return UrlModel(EXAMPLES)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of an address column; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def count_words(pages: DataFrame, page: str = "html") -> DataFrame:
    """``(word, n)``: how often each word of up to ``LONGEST`` letters stands in the text of all pages."""
    text = F.lower(F.regexp_replace(F.col(page), "<[^>]*+>", " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.filter(F.length("word").between(2, LONGEST)).groupBy("word").agg(F.count("*").alias("n"))


@cache
def _functions() -> tuple:
    @F.arrow_udf("array<string>")
    def names(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([address_names(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def parts(names: pa.Array) -> pa.Array:
        found = [list({n[k:end] for k in range(len(n)) for end in range(k + 2, min(len(n), k + LONGEST) + 1)}) for n in names.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    @F.arrow_udf("double")
    def evidence(names: pa.Array, seen: pa.Array) -> pa.Array:
        model = _model()
        return pa.array([model.evidence(n, {w["word"]: w["share"] for w in s or ()}) for n, s in zip(names.to_pylist(), seen.to_pylist())], pa.float64())

    @F.arrow_udf("double")
    def probability(evidence: pa.Array) -> pa.Array:
        return pa.array(map(_model().probability, evidence.to_pylist()), pa.float64())

    return names, parts, evidence, probability


def name_evidence(names: DataFrame, words: DataFrame | None) -> DataFrame:
    """``(name, evidence)`` of each of the distinct ``names`` that has any, split with the help of counted ``words``."""
    _, parts, evidence, _ = _functions()
    seen = F.lit(None).cast("array<struct<word:string,share:double>>")
    if words is not None:
        words = stage(words, "page_words", sampled=False)
        total = words.agg(F.sum("n")).first()[0] or 1
        found = names.select("name", F.explode(parts("name")).alias("word")).join(words, "word")
        found = found.groupBy("name").agg(F.collect_list(F.struct("word", (F.col("n") / total).alias("share"))).alias("seen"))
        names, seen = names.join(found, "name", "left"), F.col("seen")
    return names.select("name", evidence("name", seen).alias("evidence")).filter("evidence != 0")


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: dict[str, str] | None = None, threshold: float = 0.5, words: DataFrame | None = None) -> DataFrame:
    """One row per page: host, path, the rule that fits, the verdict, and the model's probability that it is unwanted.

    ``words`` are the counts of ``count_words``.
    """
    host, path = url_parts(url)
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rules = RULES if rules is None else rules
    names, _, _, probability = _functions()
    named = parts.select("page_id", F.explode(names("host", "path")).alias("name"))
    known = stage(name_evidence(named.select("name").distinct(), words), "name_evidence", sampled=False)
    found = named.join(known, "name").groupBy("page_id").agg(F.sum("evidence").alias("evidence"))
    judged = parts.join(found, "page_id", "left").select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), probability(F.coalesce("evidence", F.lit(0.0))).alias("unwanted"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    by_words = F.when(F.col("unwanted") > threshold, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_words).alias("verdict"), "unwanted")

"""Toxic texts by a lexicon that also knows misspelled words.

The lexicon is learned from labelled examples: words, and beginnings of words, that toxic
texts use many times as often as others. It is kept as a trie. Levenshtein automata run over
the trie along with each word of a text, so a word is compared with the whole lexicon at
once and is given up as soon as no entry can be near enough. What stands around a hit
then tells abuse from a quotation or a report of it, and the number of hits, also for the
length of the text, gives its probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.common import free_name
from retail_marts.llm.learning import Logistic, fold, labelled_sample, scorer

#: Most labelled documents to learn from: clean ones and toxic ones.
CLEAN_EXAMPLES, TOXIC_EXAMPLES = 2500, 800
#: Toxic examples that must have an entry, and how many times as often toxic texts must use it.
LEAST_EXAMPLES, LEAST_LIFT = 3, 8
#: An entry's examples times the logarithm of its lift; below this it must explain examples that have no hit yet.
LEAST_WEIGHT = 40
#: Shortest beginning of a word, and shortest entry that is also found misspelled by one letter.
STEM_LETTERS, FUZZY_LETTERS = 4, 5
#: What a misspelled hit counts for, and what a hit counts for in a quotation or a report.
MISSPELLED, QUOTED, REPORTED = 0.8, 0.25, 0.6
#: Characters on each side of a hit that are its context.
WINDOW = 60
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»]")
#: Words that report what somebody else said.
_REPORTS = re.compile(r"\b(?:said|says|wrote|writes|called|calls|quoted?|the (?:word|term|slur|insult)|"
                      r"dit|écrit|sagte|schrieb|dijo|escribió)\b")


@dataclass(frozen=True)
class Entry:
    """A word, or with ``stem`` the beginning of words; ``misspelled`` if one letter may be wrong."""

    text: str
    stem: bool
    misspelled: bool = False


class LexiconAutomaton:
    """Levenshtein automata of all entries, run over their trie together.

    A state is a set of (trie node, letters wrong so far). States and steps between them are
    worked out when a word first needs them and kept; they are few, as letters that no entry has count as one."""

    def __init__(self, entries):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[Entry]] = [[]]
        self.slack = [0]  # letters that may be wrong in an entry below the node
        for entry in entries:
            node = 0
            for letter in ["", *entry.text]:
                if letter:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.ends.append([])
                        self.slack.append(0)
                    node = self.children[node][letter]
                self.slack[node] = max(self.slack[node], int(entry.misspelled))
            self.ends[node].append(entry)
        self.letters = {letter for node in self.children for letter in node}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[float, float]] = []
        self.start = self._number({(0, 0)})

    def _number(self, places: set[tuple[int, int]]) -> int:
        """The number of the state with these places and those a missing letter leads to; -1 for none."""
        todo = list(places)
        while todo:
            node, wrong = todo.pop()
            for child in self.children[node].values():
                if wrong < self.slack[child] and (child, wrong + 1) not in places:
                    places.add((child, wrong + 1))
                    todo.append((child, wrong + 1))
        state = frozenset(places)
        if not state:
            return -1
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            hits = [(MISSPELLED if wrong else 1.0, e.stem) for node, wrong in state
                    for e in self.ends[node] if wrong <= e.misspelled]
            self.found.append((max((c for c, _ in hits), default=0.0), max((c for c, stem in hits if stem), default=0.0)))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, wrong in self.states[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], wrong))
            if wrong < self.slack[node]:
                places.add((node, wrong + 1))
            places.update((child, wrong + 1) for child in self.children[node].values() if wrong < self.slack[child])
        return self._number(places)

    def match(self, word: str) -> float:
        """1 for a word of the lexicon, :data:`MISSPELLED` for one that is nearly so, else 0."""
        state, best = self.start, 0.0
        for letter in word:
            if letter not in self.letters:
                letter = ""
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            if following < 0:
                return best
            state = following
            best = max(best, self.found[state][1])  # the beginning is enough for a stem
        return max(best, self.found[state][0])


def _in_context(text: str, start: int, end: int) -> float:
    """1 for plain use of the word at ``start``, less in a quotation or a report."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    line_before, line_after = before.rpartition("\n")[2], after.partition("\n")[0]
    if len(_QUOTES.findall(line_before)) % 2 and _QUOTES.search(line_after):
        return QUOTED
    return REPORTED if _REPORTS.search(line_before) else 1.0


def _measures(texts, entries: tuple[Entry, ...], innocent: frozenset[str]) -> np.ndarray:
    """For each text the logarithm of its hits and their share of its words, both weighted by context.
    Words in ``innocent`` are no hits."""
    automaton, known, rows = LexiconAutomaton(entries), {}, []
    for text in texts:
        text = (text or "").lower()
        words = _WORD.findall(text)
        hits = set()
        for word in set(words):
            if word not in known:
                known[word] = 0.0 if word in innocent else automaton.match(word)
            if known[word]:
                hits.add(word)
        weight = sum(known[match[0]] * _in_context(text, *match.span())
                     for match in _WORD.finditer(text) if match[0] in hits) if hits else 0.0
        rows.append((np.log1p(weight), weight / (len(words) + 20)))
        if len(known) > 500_000:  # bounds memory; words are matched anew when they return
            known.clear()
    return np.array(rows, float).reshape(-1, 2)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, a few hundred entries at most, the probability that hits give, and the words of
    clean examples that look like misspelled entries."""

    entries: tuple[Entry, ...]
    chance: Logistic
    innocent: frozenset[str] = frozenset()

    def score(self, texts) -> np.ndarray:
        """The probability that each text is toxic; 0 without a hit."""
        measured = _measures(texts, self.entries, self.innocent)
        return np.where(measured[:, 0] > 0, self.chance.probability(measured), 0.0)


def _forms(word: str) -> list[tuple[str, bool]]:
    """The word itself and its beginnings, as (text, is a beginning)."""
    return [(word, False), *((word[:n], True) for n in range(STEM_LETTERS, min(len(word), 12)))]


def _different(texts: list[str]) -> list[Counter]:
    """The words of each text, without texts that share most of their longest words with an
    earlier one: those are copies, which would make any rare word look telling."""
    seen, kept = set(), []
    for text in texts:
        words = Counter(_WORD.findall(text.lower()))
        longest = sorted(words, key=lambda w: (-len(w), w))[:6]
        if sum(word in seen for word in longest) * 2 <= len(longest):
            kept.append(words)
        seen.update(longest)
    return kept


def learn_lexicon(toxic: list[Counter], clean: list[Counter]) -> tuple[list[Entry], frozenset[str]]:
    """Entries are taken one by one, the most telling form of the words not yet matched first.
    Entries of :data:`FUZZY_LETTERS` letters are also found misspelled. The second result has the
    words of clean examples that are that near to one, but are words of their own."""
    uses: dict[str, dict[int, int]] = defaultdict(dict)
    for i, words in enumerate(toxic):
        for word, n in words.items():
            if len(word) > 2:
                uses[word][i] = n
    holders: dict[tuple[str, bool], Counter] = defaultdict(Counter)  # toxic examples, and words of the form in each
    for word, examples in uses.items():
        for form in _forms(word):
            holders[form].update(dict.fromkeys(examples, 1))
    holders = {form: found for form, found in holders.items() if len(found) >= LEAST_EXAMPLES}
    in_clean, clean_words = Counter(), Counter()
    for words in clean:
        clean_words.update(words)
    for word, n in clean_words.items():
        for form in _forms(word):
            if form in holders:
                in_clean[form] += n
    share = clean_words.total() / max(1, sum(map(Counter.total, toxic)))

    def weight(form: tuple[str, bool]) -> float:
        lift = share * holders[form].total() / (in_clean[form] + 0.5)
        return len(holders[form]) * np.log(lift) if lift >= LEAST_LIFT else 0.0

    weights = {form: w for form in holders if (w := weight(form))}
    entries, explained = [], set()
    while weights:
        text, stem = form = max(weights, key=lambda f: (weights[f], len(f[0]), f))
        telling, found = weights.pop(form), holders[form].keys()
        if len(found) < LEAST_EXAMPLES or telling < LEAST_WEIGHT and len(found - explained) < LEAST_EXAMPLES:
            continue
        entries.append(Entry(text, stem))
        explained |= found
        for word in [w for w in uses if w == text or stem and w.startswith(text)]:
            for other in _forms(word):
                if other in weights:
                    holders[other] -= Counter(dict.fromkeys(uses[word], 1))
                    weights[other] = weight(other)
            del uses[word]

    exact = LexiconAutomaton(entries)
    entries = [replace(entry, misspelled=len(entry.text) >= FUZZY_LETTERS) for entry in entries]
    loose = LexiconAutomaton(entries)
    return entries, frozenset(word for word in clean_words if loose.match(word) and not exact.match(word))


def fit(sample: pd.DataFrame, share_toxic: float) -> ToxicityModel:
    """Learns the lexicon and the probability from (text, label). Without toxic or without clean
    examples the lexicon is empty, and every text scores 0."""
    clean, toxic = (list(sample["text"][sample["label"] == value]) for value in (0, 1))
    entries, innocent = learn_lexicon(_different(toxic), _different(clean)) if clean and toxic else ((), frozenset())
    if not entries:
        return ToxicityModel((), Logistic.constant(share_toxic, 2))
    is_toxic = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    chance = Logistic.fit(_measures(clean + toxic, entries, innocent), is_toxic, share_toxic)
    return ToxicityModel(tuple(entries), chance, innocent)


def learned_from(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The lexicon of the labels in ``labels`` outside the held-out fold."""
    return fit(*labelled_sample(docs, labels, "toxic", fold("doc_id", 4) != 2,
                                {0: CLEAN_EXAMPLES, 1: TOXIC_EXAMPLES}))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below :data:`THRESHOLD`, columns unchanged. NULL and empty
    texts score 0 and stay."""
    score = free_name(docs, "_toxicity")
    return (docs.withColumn(score, scorer(model)(text_col)).where(F.col(score) < THRESHOLD)
            .select(*docs.columns))


def toxicity_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: how certain it is toxic, and the prediction. ``held_out``
    marks the fold whose labels aren't learned from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    model = learned_from(docs, spark.read.parquet(f"{location}/labels.parquet"))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                         scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Toxicity scores from a learned lexicon, misspellings and context included.

The lexicon is learned from labelled documents: words, and beginnings of words for
languages that build compounds.  Its trie is intersected with Levenshtein automata,
so that one walk over the letters of a word tells whether it is within one edit of
any term.  The product automaton is made deterministic state by state as words ask
for it, and most words leave it after a few letters.

Each match is then seen in its window of words: one between an opening and a closing
quotation mark or after a reporting word counts as quoted, and matches close together count as abuse.  Boosted
trees turn these counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.quality_classifier import fit_trees, held_out, labelled_rows
from cohortmine.llm.words import pieces
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

# Labelled documents that the lexicon is learned from, at most; drawn at random.
LEXICON_ROWS = 10_000
LEXICON_TERMS = 500
MIN_DEVIATIONS = 5.0
STEM_LENGTHS = range(4, 10)
# Terms of this length are also found with one letter wrong.
FUZZY_LENGTH = 5
THRESHOLD = 0.5
WINDOW = 8
# Distinct words whose match a task remembers.
CACHE_WORDS = 500_000

REPORTING = frozenset("said says say called calls quoted quote wrote writes term word insult dit sagt dijo".split())
# A word may begin with digits and symbols that stand for letters.
_WORD = re.compile(r"(?<![\d_*@$!])[\d_*@$!]*+[^\W\d_][\w*@$!]*")
_MARKS = "0123456789_*@$!"
# Clean documents that make a word an ordinary one rather than a misspelled term.
ORDINARY_DOCS = 3
# A quotation within a line.  An apostrophe inside a word neither opens nor closes one.
_QUOTATION = re.compile(
    r"""["][^"\n]*["]|“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»|»[^«\n]*«"""
    r"""|(?<!\w)['](?=\w)(?:[^'\n]|(?<=\w)['](?=\w))*['](?!\w)|‘(?:[^’\n]|(?<=\w)’(?=\w))*’(?!\w)"""
)

FEATURES = ("exact", "misspelled", "stems", "quoted", "distinct", "densest", "per_100_words")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word (ending in ``$``) or word beginning."""
    for batch in pieces(batches):
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"].to_pylist(), batch["y"].to_pylist()):
            terms = set()
            for word in {w.lstrip(_MARKS) for w in _WORD.findall((text or "").lower())}:
                terms.update(word[:k] for k in STEM_LENGTHS if k < len(word))
                if len(word) >= STEM_LENGTHS[0]:
                    terms.add(word + "$")
            counts[int(label)].update(terms)
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(keys, pa.string()), *(pa.array([counts[k][t] for t in keys], pa.int64()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame, max_terms: int = LEXICON_TERMS) -> tuple[list[str], list[str]]:
    """Words and word beginnings that mark toxic documents, from rows of ``text, y``.

    A term must occur in five times the share of toxic documents that it has of clean
    ones, by ``MIN_DEVIATIONS`` standard deviations of what chance would give.  Of terms that continue each other the most telling one is taken, the
    longest among equals.
    """
    totals = dict(labelled.groupBy(F.col("y").cast("int")).count().collect())
    if not totals.get(0) or not totals.get(1):
        return [], []
    counts = labelled.select("text", "y").mapInArrow(_count_terms, "term string, toxic long, clean long")
    share = {k: F.sum(k) / float(totals[y]) for k, y in (("toxic", 1), ("clean", 0))}
    worth = F.col("p") - 3 * F.col("q")
    n_docs = {y: float(n) for y, n in totals.items()}
    pooled = (F.col("p") * n_docs[1] + F.col("q") * n_docs[0]) / (n_docs[0] + n_docs[1])
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n_docs[0] + 1 / n_docs[1]))
    found = (
        counts.groupBy("term")
        .agg(share["toxic"].alias("p"), share["clean"].alias("q"))
        .where((F.col("p") >= 5 * F.col("q")) & (F.col("p") - F.col("q") >= MIN_DEVIATIONS * spread))
        .orderBy(worth.desc(), F.length("term").desc(), "term")
        .limit(20 * max_terms)
    )
    chosen: list[str] = []
    for row in found.collect():
        term = row.term.rstrip("$")
        related = any(term.startswith(c.rstrip("$")) or c.startswith(term) for c in chosen)
        if not related and len(chosen) < max_terms:
            chosen.append(row.term)
    return [c[:-1] for c in chosen if c.endswith("$")], [c for c in chosen if not c.endswith("$")]


def ordinary_words(labelled: DataFrame, terms: list[str], stems: list[str]) -> frozenset[str]:
    """Words one edit from a term that clean documents use too, such as "boron" beside "moron"."""

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms, stems)
        for batch in _count_terms(batches):
            words = batch["term"].to_pylist()
            yield batch.filter(pa.array([w[-1] == "$" and automaton.match(w[:-1]) == "misspelled" for w in words], pa.bool_()))

    totals = dict(labelled.groupBy(F.col("y").cast("int")).count().collect())
    if not terms or not totals.get(0) or not totals.get(1):
        return frozenset()
    counts = labelled.select("text", "y").mapInArrow(near_terms, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = F.col("toxic") / float(totals[1]) >= 5 * F.col("clean") / float(totals[0])
    return frozenset(r.term[:-1] for r in counts.where((F.col("clean") >= ORDINARY_DOCS) & ~telling).collect())


class TermAutomaton:
    """The lexicon's trie intersected with Levenshtein automata of distance one.

    A state is a set of pairs (trie node, edits made); transitions are computed when
    first needed.  ``match`` tells how a word matches: "exact", "misspelled", "stems"
    or None.  ``ordinary`` words are never misspelled terms.
    """

    def __init__(self, terms: list[str], stems: list[str], ordinary: frozenset[str] = frozenset()) -> None:
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.kind: list[str | None] = [None]
        self.fuzzy: list[bool] = [False]
        for word, kind in [*((t, "exact") for t in terms), *((s, "stems") for s in stems)]:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.kind.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= kind == "exact" and len(word) >= FUZZY_LENGTH
            self.kind[node] = kind
        self.fuzzy[0] = any(len(t) >= FUZZY_LENGTH for t in terms)
        self.start = frozenset({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if not edits and self.fuzzy[node]:
                after.add((node, 1))  # a letter too many
                for other in self.children[node].values():
                    if self.fuzzy[other]:
                        after.add((other, 1))  # a wrong letter
                        missing = self.children[other].get(letter)
                        if missing is not None:
                            after.add((missing, 1))
        return frozenset(after)

    def match(self, word: str) -> str | None:
        state = self.start
        for letter in word:
            key = (state, letter)
            after = self.steps.get(key)
            if after is None:
                after = self.steps[key] = self._step(state, letter)
            state = after
            if not state:
                return None
            if any(not edits and self.kind[node] == "stems" for node, edits in state):
                return "stems"
        if any(not edits and self.kind[node] == "exact" for node, edits in state):
            return "exact"
        if word in self.ordinary:
            return None
        for node, edits in state:
            whole = edits and self.kind[node] == "exact"
            cut = not edits and any(self.kind[c] == "exact" and self.fuzzy[c] for c in self.children[node].values())
            if (whole and self.fuzzy[node]) or cut:
                return "misspelled"
        return None


def _scanner(terms: list[str], stems: list[str], ordinary: frozenset[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms, stems, ordinary)

        def match(word: str) -> str | None:
            bare = word.lstrip(_MARKS)
            kind = automaton.match(bare) or automaton.match(bare.rstrip("*@$!"))
            if kind or bare == word or bare in automaton.ordinary:
                return kind
            return automaton.match(word) or automaton.match(word.strip("*@$!"))

        known: dict[str, str | None] = {}
        for batch in pieces(batches):
            rows = []
            for text in batch["text"].to_pylist():
                text = (text or "").lower()
                words = _WORD.findall(text)
                hits = []
                for place, word in enumerate(words):
                    if word in known:
                        kind = known[word]
                    else:
                        if len(known) >= CACHE_WORDS:
                            known.clear()
                        kind = known[word] = match(word)
                    if kind:
                        hits.append((place, word, kind))
                rows.append(_describe(text, words, hits) if hits else [0.0] * len(FEATURES))
            values = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "statistics"])

    return scan


def _describe(text: str, words: list[str], hits: list[tuple[int, str, str]]) -> list[float]:
    """``FEATURES`` of a text in lower case with matches; each counts as quoted or not by its own place."""
    quotations = [m.span() for m in _QUOTATION.finditer(text)]
    starts = [m.start() for m in _WORD.finditer(text)] if quotations else []
    opened = np.array([start for start, _ in quotations])
    counts: Counter = Counter()
    plain, found = [], set()
    for place, word, kind in hits:
        quotation = int(np.searchsorted(opened, starts[place])) - 1 if quotations else -1
        quoted = quotation >= 0 and starts[place] < quotations[quotation][1]
        if quoted or not REPORTING.isdisjoint(words[max(0, place - 3) : place]):
            counts["quoted"] += 1
        else:
            counts[kind] += 1
            plain.append(place)
            found.add(word)
    places = np.array(plain)
    densest = (np.searchsorted(places, places + 5 * WINDOW, side="right") - np.arange(len(places))).max() if plain else 0
    return [*(float(counts[k]) for k in FEATURES[:4]), float(len(found)), float(densest), 100.0 * len(plain) / len(words)]


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Learn the lexicon and its weights from the labelled documents and score every document.

    ``labels`` has ``doc_id, toxic``.  Returns ``doc_id, held_out, score, predicted``, one
    row per row of ``docs``; ``score`` is the chance of toxicity.  Null and empty texts
    have no matches and get the score of such texts.  Without labels of both kinds
    every document gets the same score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = materialize(labelled_rows(docs, labels, "toxic", LEXICON_ROWS).select("text", "y"))
    terms, stems = learn_lexicon(labelled)
    ordinary = ordinary_words(labelled, terms, stems)
    table = materialize(docs.mapInArrow(_scanner(terms, stems, ordinary), "doc_id long, statistics array<double>"))
    rows = labelled_rows(table, labels, "toxic").select("statistics", "y").toPandas()
    x = np.array(rows["statistics"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    trees = fit_trees(x, rows["y"].to_numpy(dtype=float))
    scored = table.mapInArrow(trees.scorer(), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document of the corpus."""
    return score_toxicity(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))

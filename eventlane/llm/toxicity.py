"""Toxicity of texts by a weighted finite-state grammar of clauses.

Small transducers read a clause word by word, side by side: one for insults and threats, one for
targets, one for negation and one for reported speech. Together they give each insult or threat a
weight: more with a target, less when negated or reported. A text is as toxic as its clauses
make it together. Weights of insults come from labelled documents: word beginnings that toxic
documents hold and others don't, which follows inflection in any language, next to a short
general list.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import mix, shingle_hashes, word_hashes
from eventlane.sources.tables import read_table

REJECTED = 0.7
# Labelled documents that the weights are learned from, at most; drawn by a hash of doc_id.
TRAINING_DOCUMENTS = 12_000
# Lengths of word beginnings that may become an insult's stem.
SHORTEST, LONGEST = 4, 12
# Share of the toxic documents that a stem must be found in.
COVERED = 0.01
# Expected number of stems that would be learned by chance.
CHANCE = 0.02

# General insults. Some are plain words as well, and weigh little without a target.
INSULTS = ("asshole", "bastard", "bitch", "idiot", "imbecile", "moron", "scum", "abschaum", "arschloch",
           "dummkopf", "connard", "crétin", "imbécile", "salaud", "cabrón", "imbécil")
INSULT_WEIGHT = 0.85
PLAIN_INSULTS = ("clown", "disgusting", "loser", "pathetic", "stupid", "trash", "worthless", "estúpido")
PLAIN_WEIGHT = 0.46
GENERAL = dict.fromkeys(INSULTS, INSULT_WEIGHT) | dict.fromkeys(PLAIN_INSULTS, PLAIN_WEIGHT)
# Threats count only with somebody they are aimed at.
THREATS = ("kill", "murder", "strangle", "hurt", "umbringen", "töten", "tuer", "matar")
THREAT_WEIGHT, AIMLESS = 0.88, 0.1
# Who is spoken to or of; as objects they follow a threat, or stand before it in some languages.
TARGETS = frozenset(("you", "your", "you're", "he", "she", "they", "him", "them", "her", "du", "dich", "dir", "ihr",
                     "tu", "te", "toi", "vous", "tú", "ti", "usted"))
AIMED_BEFORE = frozenset(("dich", "dir", "euch", "te", "toi", "vous", "ti"))
AIMED_AFTER = frozenset(("you", "your", "him", "her", "them", "dich", "te", "toi", "ti"))
NEGATIONS = frozenset(("not", "never", "no", "isn't", "aren't", "wasn't", "kein", "keine", "nicht", "pas",
                       "jamais", "nunca"))
CONTRASTS = frozenset(("but", "sondern", "aber", "mais", "pero", "sino"))
REPORTS = frozenset(("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "disait", "écrit",
                     "dijo", "escribió"))
# How far, in words, a target and a negation reach, and what each context makes of a weight.
REACH_TARGET, REACH_NEGATION = 5, 7
TARGETED, NEGATED, REPORTED = 1.1, 0.5, 0.7
SURE = 0.99
_CLAUSE_END = re.compile(r"[.!?;\n]")
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")


def _target(words: list[str], near: frozenset[str]) -> list[bool]:
    """Whether a word of ``near`` stands up to ``REACH_TARGET`` words before each word."""
    out, left = [], 0
    for word in words:
        out.append(left > 0)
        left = REACH_TARGET if word in near else left - 1
    return out


def _negated(words: list[str]) -> list[bool]:
    """Whether each word is in reach of a negation, which ends at a new target or a contrast."""
    out, left = [], 0
    for word in words:
        out.append(left > 0)
        left = (REACH_NEGATION if word in NEGATIONS else
                0 if word in TARGETS or word in CONTRASTS else left - 1)
    return out


class Grammar:
    """Scores texts with the weights of stems: insults and threats."""

    def __init__(self, insults: dict[str, float]):
        import ahocorasick

        self.words = ahocorasick.Automaton()
        for stem in THREATS:
            self.words.add_word(stem, (stem, None))
        for stem, weight in insults.items():
            self.words.add_word(stem, (stem, weight))
        self.words.make_automaton()

    @staticmethod
    def clause(words: list[str], found: dict[int, float | None]) -> list[float]:
        """What the transducers give for the words ``found`` (place: weight, None for threats)."""
        def after(near: frozenset[str]) -> list[bool]:
            return _target(words[::-1], near)[::-1]

        aimed = [a or b for a, b in zip(_target(words, TARGETS), after(TARGETS))]
        threatened = [a or b for a, b in zip(_target(words, AIMED_BEFORE), after(AIMED_AFTER))]
        negated, reported = _negated(words), not REPORTS.isdisjoint(words)
        out = []
        for place, weight in found.items():
            if weight is None:
                weight = THREAT_WEIGHT if threatened[place] else AIMLESS
            elif aimed[place]:
                weight = min(SURE, max(weight, INSULT_WEIGHT) * TARGETED)
            out.append(weight * (NEGATED if negated[place] else 1) * (REPORTED if reported else 1))
        return out

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        matches, last = {}, -1
        for end, (stem, weight) in self.words.iter(text):
            start = end - len(stem) + 1
            if start > last and not (start and text[start - 1].isalpha()):  # at the start of a word
                matches[start], last = weight, end
        if not matches:
            return 0.0
        ends = [m.start() for m in _CLAUSE_END.finditer(text)]
        clauses: dict[int, list[int]] = {}
        for start in matches:
            clauses.setdefault(bisect(ends, start), []).append(start)
        clean = 1.0
        for i, starts in clauses.items():
            words = list(_WORD.finditer(text, ends[i - 1] + 1 if i else 0, ends[i] if i < len(ends) else len(text)))
            begins = [w.start() for w in words]
            found = {bisect(begins, start) - 1: matches[start] for start in starts}
            for weight in self.clause([w.group() for w in words], found):
                clean *= 1 - weight
        return 1 - clean


@lru_cache(maxsize=4)
def _grammar(insults: tuple[tuple[str, float], ...]) -> Grammar:
    return Grammar(dict(insults))


def _with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three MinHash values of each text's three-word shingles."""
    for batch in batches:
        marks = []
        for text in batch["text"].to_pylist():
            found = shingle_hashes(word_hashes(text.encode()), 3)
            marks.append([int(mix(found + np.uint64(i)).min().view(np.int64)) if len(found) else i
                          for i in range(3)])
        yield pa.RecordBatch.from_arrays(
            [batch["text"], batch["toxic"], *(pa.array([m[i] for m in marks], pa.int64()) for i in range(3))],
            ["text", "toxic", "m0", "m1", "m2"])


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with and without the label for each word beginning, summed by batch."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = {w.strip(".,;:!?()\"'|")[:LONGEST] for w in (text or "").lower().split()}
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, len(w) + 1)})
        stems = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()),
             pa.array([counts[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])


def learn_insults(labelled: DataFrame) -> tuple[tuple[str, float], ...]:
    """Stems with weights from ``labelled`` (text, toxic 0 or 1), a bounded sample.

    A stem is kept when toxic documents hold it so much
    more often than their share that chance is ruled out; of beginnings of each other, the
    longest that still covers most of the shortest one's documents. Copies, near ones
    included, count about once: of texts with an equal MinHash value one stays.
    """
    rows = labelled.where("toxic is not null and text is not null").select(
        "text", (F.col("toxic") > 0).cast("int").alias("toxic")).mapInArrow(
        _with_marks, "text string, toxic int, m0 long, m1 long, m2 long")
    for mark in ("m0", "m1", "m2"):
        rows = rows.dropDuplicates([mark])
    rows = rows.select("text", "toxic").persist()
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        rows.unpersist()
        return tuple(sorted(GENERAL.items()))
    share = sizes[1] / (sizes[0] + sizes[1])
    found = rows.select("text", "toxic").mapInArrow(_stems, "stem string, toxic long, clean long").groupBy(
        "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") >= max(4, COVERED * sizes[1])) & (F.col("clean") <= F.col("toxic") / 10))
    # a few stems: each is in one of COVERED toxic documents at least, and hardly in others
    stems = {r["stem"]: (r["toxic"], r["clean"]) for r in found.collect()}
    rows.unpersist()

    def chance(toxic: int, clean: int) -> float:
        n = toxic + clean
        return sum(comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(toxic, n + 1))

    tested = max(1, len(stems)) * 10
    good = {s: v for s, v in stems.items() if chance(*v) * tested <= CHANCE}
    learned = {}
    for stem in sorted(good, key=len):
        if any(stem[:n] in good for n in range(SHORTEST, len(stem))):
            continue  # its beginning is one already
        while longer := [s for s in good if len(s) == len(stem) + 1 and s.startswith(stem)
                         and good[s][0] >= 0.95 * good[stem][0]]:
            stem = longer[0]
        toxic, clean = good[stem]
        learned[stem] = round((toxic + 0.5) / (toxic + clean + 1), 4)
    return tuple(sorted((GENERAL | learned).items()))


def score_toxicity(documents: DataFrame, insults: tuple[tuple[str, float], ...], keep: list[str]
                   ) -> DataFrame:
    """Score the whole ``text`` of each of ``documents``.

    Returns ``document`` (the columns ``keep``) and ``score`` (0 to 1). Null and empty texts
    score 0; repeated rows are scored alike and kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar(insults)
        for batch in batches:
            scores = [grammar.score(t.as_py()) for t in batch["scored"]]
            yield pa.RecordBatch.from_arrays([batch["document"], pa.array(scores, pa.float64())],
                                             ["document", "score"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                            F.col("text").cast("string").alias("scored"))
    return rows.mapInArrow(run, rows.select("document", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def insults_of_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS
                      ) -> tuple[tuple[str, float], ...]:
    """Learn from at most ``most`` labelled documents that are not held out."""
    known = labels.select(F.col("doc_id").alias("id"), "toxic").where(~held_out(F.col("id")))
    drawn = known.where("toxic is not null").orderBy(F.xxhash64("id")).limit(most)
    return learn_insults(documents.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id")))


def toxic_documents(spark, tables: str) -> DataFrame:
    """Score all ``documents``; 1 is predicted from ``REJECTED`` on."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    insults = insults_of_labels(documents, read_table(spark, tables, "labels", ["doc_id", "toxic"]))
    return score_toxicity(documents, insults, ["doc_id"]).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= REJECTED).cast("int").alias("predicted"))

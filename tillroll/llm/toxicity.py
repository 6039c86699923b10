"""Toxicity of texts from a weighted lexicon that is learnt from labelled ones.

Texts are folded first: look-alike letters of other alphabets, digits and signs inside
words become the letters they imitate. The lexicon holds word beginnings and whole words
with a weight each, how much more often toxic texts use them, and exception phrases, longer
forms that clean texts use, which cancel the entry they begin with. An Aho-Corasick
automaton finds all of them in one pass. The weights are summed and set against the
length of the text: a long text has some matches by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import bound_batches, keep_texts, map_rows, record_batch, steps

# Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux"))
# Digits and signs that stand for letters within a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_HOMOGLYPHS = str.maketrans(HOMOGLYPHS)
_HAS_HOMOGLYPH = re.compile(f"[{''.join(HOMOGLYPHS)}]")
# A run of letters, digits and signs that is not of letters alone, from its start on.
_MIXED = re.compile(r"(?<![^\W_])(?<![@$!])[^\W\d_]*+[\d@$!](?:[^\W_]|[@$!])*+")
_LETTER = re.compile(r"[^\W\d_]")
_SIGNS = re.compile(r"[\d@$!]+")
_EDGES = re.compile(r"^[\d@$!]+|[\d@$!]+$")
# "!" at the end of a word, also as "!!!1!".
_SHOUT = re.compile(r"!(?:![!1]*)?$")
_NO_LETTER = re.compile(r"[\W\d_]+")
_USES = pa.schema([("entry", pa.string()), ("toxic", pa.int64()), ("uses", pa.int64()), ("texts", pa.int64())])


def _letters_for(signs: re.Match) -> str:
    """The letters that ``signs`` imitate; with a digit that imitates none, they are a number."""
    return "".join(SUBSTITUTES[s] for s in signs[0]) if SUBSTITUTES.keys() >= set(signs[0]) else signs[0]


def _spaced(text: str) -> str:
    return f" {_NO_LETTER.sub(' ', text).strip()} "


def folded(text: str, weigh: Callable[[str], float] | None = None) -> str:
    """Lower-case words between single spaces, with imitated letters put right.

    Digits and signs at the edge of a word may imitate letters or just stand beside it. They are
    taken for letters, unless the word without them has more weight by ``weigh``.
    """
    def unmasked(match: re.Match) -> str:
        if not _LETTER.search(match[0]):
            return match[0]
        run = _SHOUT.sub("", match[0])
        whole, inner = (_SIGNS.sub(_letters_for, r) for r in (run, _EDGES.sub("", run)))
        return inner if weigh and inner != whole and weigh(_spaced(inner)) > weigh(_spaced(whole)) else whole

    text = text.lower()
    if _HAS_HOMOGLYPH.search(text):
        text = text.translate(_HOMOGLYPHS)
    return _spaced(_MIXED.sub(unmasked, text))


def entries_of(word: str, shortest: int = 4, longest: int = 8) -> list[str]:
    """What a lexicon may hold of a word: its beginnings and, with a closing space, all of it.

    Every entry starts with a space, so it matches at the start of words only.
    """
    return [f" {word[:n]}" for n in range(shortest - 1, min(longest, len(word)) + 1)] + [f" {word} "]


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries, exception phrases, and how sum and length make a probability."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    per_word: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self):
        import ahocorasick

        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), None))
        machine.make_automaton()
        return machine

    def evidence(self, text: str, machine) -> float:
        """Sum of the weights in a text, less what its length makes likely."""
        text = folded(text, lambda word: self.weight(word, machine))
        return self.weight(text, machine) - self.per_word * (text.count(" ") - 1)

    def weight(self, text: str, machine) -> float:
        """Sum of the weights in a folded text."""
        if not len(machine):
            return 0.0
        found = [(end - size + 1, end + 1, weight) for end, (size, weight) in machine.iter(text)]
        spared = [(a, b) for a, b, weight in found if weight is None]
        # Spaces belong to both neighbours, so a phrase covers all entries that start in it.
        cancelled = {a for a, _, weight in found if weight is not None
                     and any(s <= a < e - 1 for s, e in spared)} if spared else ()
        return sum(weight for a, _, weight in found if weight is not None and a not in cancelled)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def _uses(rows: DataFrame, pick: Callable[[str], Iterable[str]]) -> DataFrame:
    """Uses of what ``pick`` takes from each word, and texts that have it, apart by label.

    The entry "" stands for all words. Each task returns its sums.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, texts = Counter(), Counter()
        for values in steps(batches):
            for text, label in zip(*values):
                own = Counter()
                for word, n in Counter(folded(text).split()).items():
                    own["", label] += n
                    for entry in pick(word):
                        own[entry, label] += n
                uses.update(own)
                texts.update(own.keys())
        if uses:
            yield record_batch(zip(*((e, label, n, texts[e, label]) for (e, label), n in uses.items())), _USES)

    def one(column: str, label: int) -> Column:
        return F.sum(F.when(F.col("toxic") == label, F.col(column)).otherwise(0))

    parts = rows.mapInArrow(run, "entry string, toxic long, uses long, texts long")
    return parts.groupBy("entry").agg(one("uses", 1).alias("toxic_uses"), one("uses", 0).alias("clean_uses"),
                                      one("texts", 1).alias("toxic_texts"), one("texts", 0).alias("clean_texts"))


def learn_lexicon(labelled: DataFrame, size: int = 60, least_texts: int = 8, text: str = "text",
                  label: str = "toxic") -> Lexicon:
    """Learn entries, exceptions and scale from texts labelled 1 (toxic) or 0.

    An entry occurs in at least ``least_texts`` toxic texts. The ``size`` entries that tell most
    are kept, none the beginning of another; of equal ones the longest. An exception is a
    whole word that clean texts use more. Rows with a null text or label are left out. If
    either label is missing, the lexicon is empty and every text scores 0.

    ``labelled`` should be a bounded sample: the driver sees its frequent entries.
    """
    bound_batches(labelled.sparkSession)
    rows = (labelled.select(F.col(text).alias("text"), F.col(label).cast("long").alias("toxic"))
            .filter("text is not null and toxic in (0, 1)"))
    frequent = _uses(rows.filter("toxic = 1"), entries_of).filter((F.col("toxic_texts") >= least_texts) & (F.col("entry") != ""))
    wanted = {r.entry for r in frequent.select("entry").collect()}
    counted = {r.entry: r for r in _uses(rows, lambda word: wanted.intersection(entries_of(word))).collect()}
    whole = counted.pop("", None)
    if not whole or not whole.toxic_uses or not whole.clean_uses:
        return Lexicon({}, frozenset(), offset=-1000.0)

    def weight(r) -> float:
        return math.log((r.toxic_uses + 1) / whole.toxic_uses) - math.log((r.clean_uses + 1) / whole.clean_uses)

    def tells(r) -> float:
        return r.toxic_texts * math.log((r.toxic_texts + 0.5) / (whole.toxic_texts + 1) * (whole.clean_texts + 1) / (r.clean_texts + 0.5))

    chosen = {}
    for r in sorted(counted.values(), key=lambda r: (-tells(r), -len(r.entry), r.entry)):
        if len(chosen) == size or tells(r) <= 0:
            break
        if weight(r) > 0 and not any(r.entry.startswith(c) or c.startswith(r.entry) for c in chosen):
            chosen[r.entry] = r
    begins = tuple(chosen)
    longer = _uses(rows, lambda word: [f" {word} "] if f" {word} ".startswith(begins) else []).filter("entry != ''").collect()
    spared = frozenset(r.entry for r in longer if r.clean_texts >= least_texts and weight(r) < 0) - set(chosen)
    per_word = sum(r.toxic_uses / whole.toxic_uses - r.clean_uses / whole.clean_uses for r in chosen.values())
    return _scaled(Lexicon({e: weight(r) for e, r in chosen.items()}, spared, per_word), rows)


def _scaled(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Fit slope and offset by logistic regression of the label on the evidence."""
    schema = pa.schema([("evidence", pa.float64()), ("toxic", pa.int64())])

    def make():
        machine = lexicon.automaton()
        return lambda texts, toxic: ([lexicon.evidence(t, machine) for t in texts], toxic)

    # Evidence is rounded and held within bounds, so there are at most 401 x 2 groups.
    grouped = (map_rows(rows, ["text", "toxic"], schema, make)
               .groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "evidence")), 1).alias("x"), "toxic").count().collect())
    x, y, n = (np.array(c, float) for c in zip(*grouped))
    design, fit = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ fit))
        gradient = design.T @ (n * (y - p)) - 1e-3 * fit
        step = np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 1e-3 * np.eye(2), gradient)
        fit = fit + np.clip(step, -1, 1)
        if abs(step).max() < 1e-8:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, lexicon.per_word, float(fit[0]), float(fit[1]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``score``, the probability that it is toxic.

    The score depends on the whole text alone. Null texts count as empty, which have no
    evidence either way. Repeated rows give repeated results. Other columns are not read.
    """
    schema = pa.schema([(key, pa.int64()), ("score", pa.float64())])

    def make():
        machine = lexicon.automaton()
        return lambda keys, texts: (keys, [lexicon.score(lexicon.evidence(t, machine)) for t in texts])

    return map_rows(docs, [F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")], schema, make)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 5_000, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, chosen by a hash of the key.

    The bound keeps learning cheap however many labels there are.
    """
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).alias("toxic")).filter("toxic is not null")
              .orderBy(F.xxhash64("_key"), "_key", "toxic").limit(rows))
    return docs.select(F.col(key).alias("_key"), "text").join(F.broadcast(chosen), "_key").select("text", "toxic")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``; rows with a null text stay."""
    def make():
        machine = lexicon.automaton()
        return lambda t: lexicon.score(lexicon.evidence(t, machine)) < threshold

    return keep_texts(docs, text, make)

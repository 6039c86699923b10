"""Collocations against a version that counts every phrase as text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.tables import ODD, prose
from tillroll.llm import collocations
from tillroll.llm.collocations import mine_collocations

LOWER = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id bigint, text string, lang string, word string, n double"


def counted_as_text(rows, least, longest, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        candidates = [p for p, v in c.items() if len(p) > 1 and v >= least]
        inside = defaultdict(int)
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], c[p])
        scored = []
        for p in candidates:
            if inside[p] < c[p]:
                score, k = min((1000 * c[p] * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def mined(spark, rows, **settings):
    docs = spark.createDataFrame([(1, *row, "x", 0.5) for row in rows], COLUMNS)
    found = [tuple(r) for r in mine_collocations(docs, **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


def texts(seed=5):
    rng = random.Random(seed)
    words, passage = prose(1, 60).split() + ["É", "日本", "\x1f", "a　b"], prose(2, 30)
    rows = []
    for _ in range(250):
        parts = [rng.choice([passage, "New York", "new  york\tcity hall", "x x x x x x", " ".join(rng.choices(words, k=12))])
                 for _ in range(rng.randint(0, 6))]
        rows.append((rng.choice([" ", ". ", "\n", ", ", " "]).join(parts), rng.choice(["en", "en", "de", None, ""])))
    return rows + [(t, "en") for t in ODD]


def test_collocations_equal_counting_as_text(spark):
    rows = texts()
    expected = counted_as_text(rows, 20, 5, 2000)
    assert len({r[0] for r in expected}) == 4 and mined(spark, rows, least=20) == expected
    assert mined(spark, rows, least=3, longest=3, top=7) == counted_as_text(rows, 3, 3, 7)


def test_collocations_from_many_small_filters(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_RUN", 2)  # quotients of more than one byte
    rows = texts(6)
    assert mined(spark, rows, least=10) == counted_as_text(rows, 10, 5, 2000)


def test_no_phrases(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(None, "en"), ("a b", None)], least=2) == set()


def test_filters_keep_phrases_whole():
    rng = np.random.default_rng(1)
    phrases = rng.integers(1, 2**63, (500, 4), np.uint64)[rng.integers(0, 500, 3000)]
    expected = Counter(map(tuple, phrases.tolist()))
    for bits in (1, 7, 8, 13, 16):
        found = {}
        for half in np.split(phrases, 2):
            for quotient, *run in collocations.filter_runs(half, bits):
                found.setdefault(quotient, []).append(run)
        merged = Counter()
        for quotient, runs in found.items():
            for key, n in zip(*collocations.merged_run(quotient, runs, 4, bits)):
                merged[tuple(key.tolist())] += int(n)
        assert merged == expected

"""Wording of sources against a version that compares all terms one by one."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.tables import ODD
from tillroll.llm.source_divergence import compare_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id bigint, text string, lang string, source string, term string, n double"


def one_by_one(rows, least_docs, top_terms):
    counts, docs, of_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        of_lang[lang or ""].update(terms)
    out = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}

        p, usual = shares(counts[lang, source]), shares(of_lang[lang])
        parts = {"pair": [], "term": [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept
                                      if counts[lang, source][t] and p[t] > usual[t]]}
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                q = shares(counts[lang, other])
                parts["pair"].append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()))
        for part, items in parts.items():
            for rank, (value, item) in enumerate(sorted(items)[:top_terms if part == "term" else None], 1):
                out.add((lang, source, part, item.decode(), -value, rank))
    return out


def compared(spark, rows, **settings):
    docs = spark.createDataFrame([(1, *row, "x", 0.5) for row in rows], COLUMNS)
    found = [tuple(r) for r in compare_sources(docs, **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_sources_equal_comparison_term_by_term(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "ca", "é日", "zz", "q") for b in ("", "x", "YY", "ß", "\x85")] + [
        "".join(rng.choices("abcdefgh", k=5)) for _ in range(1500)]
    rows = []
    for i in range(400):
        source = rng.choice(["a", "b", "c", "é", None, ""])
        few = words[:40 + 20 * len(source or "")] if rng.random() < 0.5 else words
        text = rng.choice([" ", "-", "1", "\n"]).join(rng.choices(few, k=rng.randint(0, 120)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    rows += [(t, "en", "odd") for t in ODD] + [(None, "en", "silent"), ("only here", "xx", "one"), ("", "xx", "two")]
    assert compared(spark, rows) == one_by_one(rows, 10, 10)
    assert compared(spark, rows, least_docs=1, top_terms=3) == one_by_one(rows, 1, 3)


def test_groups_without_terms_and_no_rows(spark):
    rows = [("a b", "xx", "one"), (None, "xx", "two")]
    assert compared(spark, rows) == {("xx", "one", "pair", "two", 0, 1), ("xx", "two", "pair", "one", 0, 1)}
    assert compared(spark, []) == set()

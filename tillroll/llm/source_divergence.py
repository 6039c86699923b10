"""How the wording of each source differs from the other sources of its language.

Every term gets a smoothed, scaled share p of its group's words, and two groups differ by
f = floor((p - q)^2 / (p + q)), summed over all terms.

f depends on the two counts of a term alone, so terms need not be compared one by one. For
each group and count a bitmap holds the terms that occur so often there. The common bits of
two bitmaps are the terms with that pair of counts, to be multiplied by their f. Terms that
a group lacks have no bitmap; their number is what the others leave over. A task holds the
bitmaps of a few hundred terms at a time, whatever the size of vocabulary and corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_steps
from tillroll.sources.scratch import Scratch

SCALE = 1_000_000_000
TERMS_PER_BLOCK = 512
_ENTRIES = 400_000  # counts that a task holds before it passes them on
_ROWS = 50_000

# ASCII letters in lower case and bytes beyond ASCII make terms, all others separate them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _counted(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Per task: how often each group uses a term and in how many documents. Each group also has
    a row with an empty term, so groups without terms are known."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def rows(groups: dict) -> Iterator[list]:
        for (of_lang, of_source), (uses, docs_) in groups.items():
            terms = [b"", *uses]
            for start in range(0, len(terms), _ROWS):
                part = terms[start:start + _ROWS]
                yield [[of_lang] * len(part), [of_source] * len(part), part, [uses[t] for t in part], [docs_[t] for t in part]]

    def work(steps: Iterator[list[list]]) -> Iterator[list]:
        groups, size = {}, 0
        for step in steps:
            for of_lang, of_source, value in zip(*step):
                uses, docs_ = groups.setdefault((of_lang, of_source), (Counter(), Counter()))
                terms, before = value.encode().translate(_LETTERS).split(), len(uses)
                uses.update(terms)
                docs_.update(set(terms))
                size += len(uses) - before
            if size > _ENTRIES:
                yield from rows(groups)
                groups, size = {}, 0
        yield from rows(groups)

    return map_steps(docs, [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                            for c, a in ((lang, "lang"), (source, "source"), (text, "text"))], schema, work)


def _share(n: Column | str, of: str, terms: str = "terms") -> Column:
    """1 + floor(SCALE * (n + 2) / (of + 2 * terms)), exact for counts beyond 64-bit products."""
    count = F.col(n) if isinstance(n, str) else n
    top = (count.cast("decimal(19,0)") + 2) * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", top, F.col(of).cast("decimal(19,0)") + 2 * F.col(terms)))


def _gap(p: str, q: str) -> Column:
    """f of two shares."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _common_cells(table: pa.Table) -> pa.Table:
    """What the terms of a block that both groups use add to each pair, beyond the sums that treat
    one side's terms as absent from the other."""
    source, names = _codes(table["source"])
    term, _ = _codes(table["term"])
    n, share, none = (table[c].to_numpy() for c in ("n", "share", "none"))
    order = np.lexsort((n, source))
    source, term, n, share, none = (v[order] for v in (source, term, n, share, none))
    new = np.concatenate([[True], (source[1:] != source[:-1]) | (n[1:] != n[:-1])])
    level = np.cumsum(new) - 1
    bits = np.zeros((term.max() // 64 + 1, level[-1] + 1), np.uint64)
    np.bitwise_or.at(bits, (term // 64, level), np.uint64(1) << (term % 64).astype(np.uint64))
    source, share, none = source[new], share[new], none[new]
    starts = np.flatnonzero(np.concatenate([[True], source[1:] != source[:-1]]))

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for at, start in enumerate(starts[:-1]):
        end = starts[at + 1]
        cells = sum(np.bitwise_count(b[start:end, None] & b[None, end:]).astype(np.int64) for b in bits)
        p, p0, q, q0 = share[start:end, None], none[start], share[None, end:], none[None, end:]
        worth = cells * (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0))
        out += zip([source[start]] * len(starts), source[starts[at + 1:]],
                   np.add.reduceat(worth.sum(0), starts[at + 1:] - end))
    a, b, value = (list(c) for c in zip(*out)) if out else ([], [], [])
    lang = table["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * 2 * len(a), pa.string()), "source": pa.array([names[i] for i in a + b], pa.string()),
                     "item": pa.array([names[i] for i in b + a], pa.string()), "value": pa.array(value * 2, pa.int64())})


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, list[str]]:
    coded = column.combine_chunks().dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()


def compare_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, lang: str = "lang",
                    source: str = "source", text: str = "text") -> DataFrame:
    """Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` lists for each group, a source of a language, all other sources of the language by
    how much they differ from it. Part ``term`` lists the ``top_terms`` terms that set the group apart
    from its whole language. Equal values are ranked by item.

    Terms are runs of letters and of characters beyond ASCII, only A-Z lower-cased; those in fewer than
    ``least_docs`` documents of a language are ignored there. Null counts as '' in all three columns.
    Groups without terms take part. Each row is a document of its own, also when rows repeat. Other
    columns are not read. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by term serves both the sums per group and those per language.
    counts = scratch.store("counts", _counted(docs, lang, source, text).repartition("lang", "term")
                           .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                           .withColumn("all_docs", F.sum("docs").over(of_term)).withColumn("all_n", F.sum("n").over(of_term))
                           .filter((F.col("all_docs") >= least_docs) | (F.col("term") == ""))
                           .select("lang", "source", "term", "n", "all_n"))
    kept = counts.filter("term != ''")
    langs = counts.groupBy("lang").agg(F.count_distinct(F.when(F.col("term") != "", F.col("term"))).alias("terms"),
                                       F.sum("n").alias("lang_words"))
    groups = scratch.store("groups", counts.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(langs, "lang")
                           .withColumn("none", _share(F.lit(0), "words")))
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "words"))

    terms = (shares.withColumn("usual", _share("all_n", "lang_words")).filter("share > usual")
             .select("lang", "source", F.col("term").alias("item"), _gap("share", "usual").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("_none"))
    levels = shares.groupBy("lang", "source", "share", "none").agg(F.count(F.lit(1)).alias("n"))
    # As if no term of one side occurred on the other: once for each direction, and for terms of neither.
    one_sided = (levels.join(others, "lang").filter("source != item").groupBy("lang", "source", "item")
                 .agg(F.sum(F.col("n") * (_gap("share", "_none") - _gap("none", "_none"))).alias("value")))
    neither = groups.join(others, "lang").filter("source != item").select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _gap("none", "_none"), F.lit(0)).alias("value"))
    block = F.pmod(F.xxhash64("term"), F.expr(f"terms div {TERMS_PER_BLOCK} + 1"))
    common = (shares.select("lang", block.alias("block"), "source", "term", "n", "share", "none").groupBy("lang", "block")
              .applyInArrow(_common_cells, "lang string, source string, item string, value bigint"))
    pairs = (neither.unionAll(one_sided).unionAll(one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
             .unionAll(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [rows.withColumn("rank", place).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    return (ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))

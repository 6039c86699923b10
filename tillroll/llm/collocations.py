"""Phrases whose words stand together more often than by chance, with exact counts.

1. Words are counted per language. Each (language, word) has a 64-bit number; a frequent word must
   not share its number with any other word, which is checked, so phrases can be counted as
   numbers without handing out a dictionary.
2. Word pairs are counted, then phrases of three to five words, only where all their words and pairs
   may be frequent. What may be is told by a bit table of fixed size; it lets some others through, which costs time
   but no exactness.
3. Tasks count phrases in counting quotient filters. An invertible permutation mixes the
   packed numbers of a phrase; its leading bits, the quotient, name a run, in which the full remainders
   stand in order with their counters. Nothing is lost, so filters of different tasks merge into
   exact counts, run by run, and the phrases are read back from them.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_steps
from tillroll.sources.scratch import Scratch

_ENTRIES = 400_000  # words that a task counts before it passes them on
_WINDOWS = 2_000_000  # words whose phrases a task counts in one filter
_ROWS = 50_000
_RUN = 2**17  # words of the corpus for each run of the filters
TABLE_BITS = 26

# One byte for all ends of pieces, a space for blanks, A-Z in lower case.
_END = b"."
_PIECES = bytes(46 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

_MIX = 0x9E3779B97F4A7C15
_UNMIX = np.uint64(pow(_MIX, -1, 2**64))


def _words(text: str) -> list[bytes]:
    """The words of a text, with ``_END`` between pieces."""
    return text.encode().translate(_PIECES).replace(_END, b" . ").split()


def _folded(numbers: np.ndarray) -> np.ndarray:
    """A mix of all columns but the first."""
    mixed = np.zeros(len(numbers), np.uint64)
    for column in numbers.T[1:]:
        mixed = (mixed ^ column) * np.uint64(_MIX)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def permuted(numbers: np.ndarray) -> np.ndarray:
    """Rows of 64-bit numbers, the first of each changed so that all its bits depend on all columns."""
    out = numbers.copy()
    out[:, 0] = (numbers[:, 0] ^ _folded(numbers)) * np.uint64(_MIX)
    return out


def restored(numbers: np.ndarray) -> np.ndarray:
    """The rows that ``permuted`` made ``numbers`` from."""
    out = numbers.copy()
    out[:, 0] = (numbers[:, 0] * _UNMIX) ^ _folded(numbers)
    return out


def _changes(keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    return np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and how often each occurs."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys[:, 0])
    new = _changes(keys[order])
    if (new[1:] & ~_changes(keys[order, :1])[1:]).any():  # different phrases with the same first number
        order = np.lexsort(keys.T[::-1])
        new = _changes(keys[order])
    starts = np.flatnonzero(new)
    return keys[order[starts]], np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts[order], starts)


def filter_runs(phrases: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Count phrases, rows of word numbers, in a quotient filter: its runs that aren't empty, each
    with quotient, remainders and counters."""
    keys, counts = _summed(permuted(phrases))
    quotients = (keys[:, 0] >> np.uint64(64 - quotient_bits)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1]])) if len(keys) else []
    width = 8 - quotient_bits // 8  # bytes that the quotient makes needless are left out
    first, others = keys[:, :1].copy().view(np.uint8)[:, :width], keys[:, 1:].copy().view(np.uint8)
    remainders, counts = np.concatenate([first, others], 1), counts.astype(np.uint32)
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(quotients[start]), remainders[start:end].tobytes(), counts[start:end].tobytes()


def merged_run(quotient: int, runs: list[tuple[bytes, bytes]], size: int, quotient_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words and their counts, from the runs of one quotient in many filters."""
    width = 8 - quotient_bits // 8
    remainders = np.frombuffer(b"".join(r for r, _ in runs), np.uint8).reshape(-1, width + 8 * (size - 1))
    first = np.zeros((len(remainders), 8), np.uint8)
    first[:, :width] = remainders[:, :width]
    keys = np.concatenate([first.view(np.uint64), remainders[:, width:].copy().view(np.uint64).reshape(-1, size - 1)], 1)
    if width < 8:  # the quotient's whole bytes
        keys[:, 0] |= np.uint64(quotient >> quotient_bits % 8 << 8 * width)
    keys, counts = _summed(keys, np.frombuffer(b"".join(c for _, c in runs), np.uint32).astype(np.int64))
    return restored(keys), counts


class _Numbers(dict):
    """Word to number, for one language; the end of a piece is 0."""

    def __init__(self, lang: str, salt: str):
        super().__init__({_END: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), xxhash.xxh64_intdigest(salt.encode(), 42))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _ENTRIES:
            self.clear()
            self[_END] = 0
            if word == _END:
                return 0
        self[word] = value = xxhash.xxh64_intdigest(word, self.seed)
        return value


def _word_counts(texts: DataFrame) -> DataFrame:
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def rows(langs: dict[str, Counter]) -> Iterator[list]:
        for lang, counts in langs.items():
            counts.pop(_END, None)
            for part in itertools.batched(counts.items(), _ROWS):
                words, n = zip(*part)
                yield [[lang] * len(part), words, n]

    def work(steps: Iterator[list[list]]) -> Iterator[list]:
        langs = {}
        for step in steps:
            for lang, text in zip(*step):
                langs.setdefault(lang, Counter()).update(_words(text))
            if sum(map(len, langs.values())) > _ENTRIES:
                yield from rows(langs)
                langs = {}
        yield from rows(langs)

    return map_steps(texts, ["lang", "text"], schema, work).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _places(numbers: np.ndarray) -> np.ndarray:
    """Place of each word or pair in a bit table."""
    mixed = permuted(numbers)[:, 0] if numbers.shape[1] > 1 else numbers[:, 0]
    return mixed >> np.uint64(64 - TABLE_BITS)


def _bit_table(places: DataFrame) -> np.ndarray:
    """A table of 2 ** TABLE_BITS bits with those at the column ``place`` set: 8 MB, however many rows there are."""
    words = places.groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(2**TABLE_BITS // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_counts(texts: DataFrame, salt: str, sizes: range, tables: list, least: int, quotient_bits: int) -> DataFrame:
    """``ids`` and ``n`` of all phrases of ``sizes`` words that occur ``least`` times, from a filter per task.

    ``tables`` are broadcast bit tables of the words, and of the pairs if known, that may be frequent.
    """
    schema = pa.schema([("size", pa.int32()), ("quotient", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def runs(parts: list[np.ndarray]) -> Iterator[list]:
        # A 0 after each text; phrases never span it.
        words = np.concatenate(parts)
        whole = (words != 0) & _is_set(tables[0].value, _places(words[:, None]))
        pairs = whole[:-1] & whole[1:]
        if len(tables) > 1:
            at = np.flatnonzero(pairs)
            pairs[at] = _is_set(tables[1].value, _places(np.stack([words[at], words[at + 1]], 1)))
        fits = pairs
        for size in range(2, max(sizes) + 1):
            if size > 2:
                fits = fits[:-1] & pairs[size - 2:]
            if size in sizes:
                at = np.flatnonzero(fits)
                found = list(filter_runs(words[at[:, None] + np.arange(size)], quotient_bits))
                for part in itertools.batched(found, 500):
                    yield [[size] * len(part), *zip(*part)]

    def work(steps: Iterator[list[list]]) -> Iterator[list]:
        langs, parts, size = {}, [], 0
        for step in steps:
            for lang, text in zip(*step):
                words = _words(text)
                numbers = langs.get(lang) or langs.setdefault(lang, _Numbers(lang, salt))
                parts.append(np.fromiter(map(numbers.__getitem__, itertools.chain(words, [_END])), np.uint64, len(words) + 1))
                size += len(words)
                if size > _WINDOWS:
                    yield from runs(parts)
                    parts, size = [], 0
        if parts:
            yield from runs(parts)

    def merge(table: pa.Table) -> pa.Table:
        size, quotient = table["size"][0].as_py(), table["quotient"][0].as_py()
        ids, n = merged_run(quotient, list(zip(table["remainders"].to_pylist(), table["counts"].to_pylist())), size, quotient_bits)
        ids, n = ids[n >= least], n[n >= least]
        places = _places(ids).astype(np.int64)
        return pa.table({"ids": pa.array(list(ids.view(np.int64)), pa.list_(pa.int64())), "n": n, "place": places})

    return (map_steps(texts, ["lang", "text"], schema, work).groupBy("size", "quotient")
            .applyInArrow(merge, "ids array<bigint>, n bigint, place bigint"))


def _numbered(words: DataFrame, least: int) -> tuple[DataFrame, str]:
    """``words`` with a number each, and the salt that gives every frequent word one of its own."""
    for salt in map(str, itertools.count()):
        out = words.withColumn("id", F.xxhash64(F.lit(salt), "lang", "word"))
        shared = out.groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("most"))
        if shared.filter((F.col("most") >= least) & ((F.col("words") > 1) | (F.col("id") == 0))).isEmpty():
            return out, salt


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, lang: str = "lang",
                      text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are phrases of 2 to ``longest`` words that occur ``a >= least`` times. Cut in two parts with ``l`` and
    ``r`` occurrences, a phrase scores floor(1000 * a * n / (l * r)), with ``n`` words in the language; its lowest
    cut counts. A phrase that only occurs inside a longer one is left out.

    Pieces end at ``. , ; : ! ?`` and line ends, words at blanks and tabs; A-Z is lower-cased. A null text is empty, a
    null language is ``und``. Each row is a document, also when rows repeat. Other columns are not read.
    Languages without such phrases, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).filter("text != ''")
    words = scratch.store("words", _word_counts(texts))
    totals = scratch.store("totals", words.groupBy("lang").agg(F.sum("n").alias("total")))
    numbered, salt = _numbered(words, least)
    frequent = scratch.store("frequent", numbered.filter(F.col("n") >= least))
    scratch.drop("words")
    quotient_bits = max(1, ((totals.agg(F.sum("total")).first()[0] or 0) // _RUN).bit_length())

    place = F.shiftrightunsigned("id", 64 - TABLE_BITS).alias("place")
    tables = [spark.sparkContext.broadcast(_bit_table(frequent.select(place)))]
    pairs = scratch.store("pairs", _phrase_counts(texts, salt, range(2, 3), tables, least, quotient_bits))
    phrases = pairs
    if longest > 2:
        tables.append(spark.sparkContext.broadcast(_bit_table(pairs)))
        phrases = pairs.unionAll(_phrase_counts(texts, salt, range(3, longest + 1), tables, least, quotient_bits))
    phrases = scratch.store("phrases", phrases.select("ids", "n"))
    scratch.drop("pairs")
    return _best(phrases, frequent, totals, top)


def _best(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, thin out, rank and spell the candidates."""
    counted = phrases.unionAll(words.select(F.array("id").alias("ids"), "n"))
    size = F.size("ids")
    # A phrase never occurs less often than a longer one around it, so equal counts mean: nowhere else.
    inner = phrases.filter(size > 2).select(F.col("n").alias("_n"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), k -> transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))")).alias("ids"))
    inner = inner.groupBy("ids").agg(F.max("_n").alias("_n"))
    kept = phrases.join(inner, "ids", "left").filter("_n is null or _n < n").select("ids", F.col("n").alias("a"))

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("_left", F.expr("slice(ids, 1, k)")).withColumn("_right", F.expr("slice(ids, k + 1, size(ids))"))
    first = words.select(F.col("id").alias("_id"), "lang")
    scored = (cuts.join(counted.toDF("_left", "l"), "_left").join(counted.toDF("_right", "r"), "_right")
              .join(first, F.col("_id") == F.col("ids")[0]).join(totals, "lang"))
    score = F.expr("cast(1000 * a as decimal(19,0)) * cast(total as decimal(18,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    lowest = (scored.withColumn("score", score).groupBy("lang", "ids", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "ids", "a", "n", "cut.score", "cut.l", "cut.r"))

    spelled = (lowest.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("_words"))
               .select("ids", F.array_join("_words.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(spelled, "ids").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

"""Fingerprints of texts that follow edit distance: order MinHash.

A text's k-mers are numbered by occurrence, so that repeats differ. Each of the hash
functions selects the few k-mers with the least values and hashes them in the order in
which they stand in the text. Two texts agree in a part of the fingerprint if they share
those k-mers in the same order; the share of equal parts falls as the edit distance grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import bound_batches, map_rows, record_batch, steps

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@dataclass
class OrderMinHash:
    """``parts`` hash functions over k-mers of ``k`` characters, ``picks`` k-mers for each."""

    k: int = 8
    parts: int = 64
    picks: int = 2
    factors: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        self.factors = (_mixed(np.arange(1, self.parts + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def kmers(self, text: str) -> np.ndarray:
        """A hash of each k-mer and its occurrence number, in text order."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        if len(codes) < self.k:  # a short text is one k-mer
            codes = np.concatenate([codes + np.uint64(1), np.zeros(self.k - len(codes), np.uint64)])
        rolled = np.zeros(len(codes) - self.k + 1, np.uint64)
        for i in range(self.k):
            rolled *= _MIX2
            rolled += codes[i:len(codes) - self.k + 1 + i]
        # Sorting hash and position as one number brings equal k-mers together in text order.
        bits = np.uint64(len(rolled).bit_length())
        at = np.arange(len(rolled), dtype=np.uint64)
        rolled = _mixed(rolled)
        joint = (rolled >> bits << bits) | at
        joint.sort()
        order, value = (joint & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), joint >> bits
        first = np.concatenate([[True], value[1:] != value[:-1]])
        occurrence = at - np.maximum.accumulate(np.where(first, at, np.uint64(0)))
        out = np.empty_like(joint)
        out[order] = _mixed(rolled[order] * _MIX2 + occurrence)
        return out

    def signature(self, text: str) -> np.ndarray:
        """One 32-bit number per hash function; all are 0 for an empty text."""
        if not text:
            return np.zeros(self.parts, np.uint32)
        kmers = self.kmers(text)
        short = (kmers >> np.uint64(32)).astype(np.uint32)
        out = np.empty(self.parts, np.uint64)
        rows = max(1, 2**17 // len(kmers))  # that a long text needs no more memory than a short one
        for i in range(0, self.parts, rows):
            values = short * self.factors[i:i + rows, None]
            each = np.arange(len(values))
            picked = []
            for _ in range(min(self.picks, len(kmers))):
                picked.append(values.argmin(1))
                values[each, picked[-1]] = np.iinfo(np.uint32).max
            tuples = np.zeros(len(values), np.uint64)
            for column in np.sort(np.stack(picked, 1), 1).T:
                tuples = _mixed(tuples * _MIX2 + kmers[column])
            out[i:i + rows] = tuples
        return (out >> np.uint64(32)).astype(np.uint32)


def as_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the hash functions that agree, from 0 to 1."""
    return float(np.mean(a == b))


def fingerprints(docs: DataFrame, method: OrderMinHash = OrderMinHash(), key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key and ``fingerprint``, 8 hex digits per hash function.

    Null texts count as empty; their fingerprint is all zeros. Texts shorter than a k-mer
    agree only if they are equal. Equal texts have equal fingerprints.
    """
    schema = pa.schema([(key, pa.int64()), ("fingerprint", pa.string())])
    return map_rows(docs, [F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")], schema,
                    lambda: lambda keys, texts: (keys, [as_text(method.signature(t)) for t in texts]))


def in_descending_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", runs: int | None = None) -> DataFrame:
    """Deal rows into runs of neighbouring keys, each with the row that follows it.

    Columns: ``run``, ``follows``, ``key``, ``text``; the rows of a run lie in one partition by
    descending key, and the last one (``follows`` is true) is the first row of the next run.
    The first run follows the last. ``runs`` bounds the number of keys that the driver sees.
    """
    from pyspark.ml.feature import Bucketizer

    runs = runs or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.col(key).cast("double").alias("_at")).na.fill({"key": -2**63, "_at": float(-2**63)})
    cuts = sorted(set(rows.approxQuantile("_at", [i / runs for i in range(1, runs)], 0.2 / runs)))
    splits = [-float("inf"), *cuts, float("inf")]
    rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_run").transform(rows).withColumn("run", -F.col("_run").cast("int"))
    heads = {r.run: r.head for r in rows.groupBy("run").agg(F.max("key").alias("head")).collect()}
    order = sorted(heads)
    before = [(run, heads[run], order[i - 1]) for i, run in enumerate(order)]
    links = rows.sparkSession.createDataFrame(before, "run int, _head long, _before int")  # one row per run
    placed = F.array(F.struct(F.col("run"), F.lit(False).alias("follows")),
                     F.when(F.col("key") == F.col("_head"), F.struct(F.col("_before").alias("run"), F.lit(True).alias("follows"))))
    return (rows.join(F.broadcast(links), "run").select(F.explode(placed).alias("_p"), "key", "text").filter("_p is not null")
            .select("_p.run", "_p.follows", "key", "text").repartition("run")
            .sortWithinPartitions("run", "follows", F.desc("key"), "text"))


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                       ("near_next", pa.float64())])


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``, as many characters or all."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compare_with_edit(docs: DataFrame, method: OrderMinHash = OrderMinHash(), key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Show how a fingerprint reacts to an edit: each text against itself with a new last third.

    The next text by descending key (after the last: the first) supplies the new third.
    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited and to the next text. Null
    texts count as empty. Rows that repeat a key follow each other by text. A single row is
    its own next.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, out = None, []
        for rows in steps(batches):
            for of_run, follows, row_key, row_text in zip(*rows):
                signature = method.signature(row_text)
                if last and last[0] == of_run:
                    _, last_key, last_text, last_signature = last
                    edited = spliced(last_text, row_text)
                    changed = method.signature(edited)
                    out.append((last_key, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), as_text(last_signature),
                                as_text(changed), likeness(last_signature, changed), likeness(last_signature, signature)))
                # Several rows follow a run if they share a key; the first of them counts.
                last = None if follows else (of_run, row_key, row_text, signature)
            if out:
                yield record_batch(zip(*out), _COMPARED)
                out = []

    bound_batches(docs.sparkSession)
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], _compared_ddl())
    return in_descending_runs(docs, key, text).mapInArrow(run, _compared_ddl())


def _compared_ddl() -> str:
    return ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")

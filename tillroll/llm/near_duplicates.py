"""Groups of near-duplicate documents by one-permutation MinHash.

1. Each text becomes a set of hashed word shingles. One hash function deals the set into
   bins and keeps the least value of each; an empty bin borrows from a bin that a fixed
   random order names, the same for all texts. Runs of bins, the bands, are bucket keys.
2. Equal sets are one class; only its document with the least key goes on.
3. In each bucket every document is a candidate for the hub alone, the document that meets
   most others, so a bucket of n documents gives n - 1 pairs. Candidates are compared by their
   whole sets.
4. In buckets that still hold several components, documents meet further hubs.
5. In buckets that are not one component even then, documents meet through the rarest of their
   edits, the shingles in which they differ from what most of the group has. No link within a
   bucket is lost, and no bucket is compared pair by pair.

With 42 bands of 6 bins, two documents of likeness 0.8 miss all common buckets with a
chance below one in 100,000.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.components import components
from tillroll.llm.id_lists import keep_listed
from tillroll.sources.scratch import Scratch

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@dataclass
class Sketcher:
    """Shingle sets and bucket keys of texts."""

    words: int = 5
    bands: int = 42
    rows: int = 6
    hashes: _WordHashes = field(default_factory=_WordHashes, repr=False)

    def __post_init__(self):
        self.bins = self.bands * self.rows
        self.lenders = np.random.default_rng(7).integers(0, self.bins, (16 * self.bins, self.bins))

    def shingles(self, text: str | None) -> np.ndarray:
        """The set of hashed shingles, ascending. Words end at ASCII white space; A-Z is lower-cased.

        A text with fewer words than a shingle has one, all its words; one without words, none.
        """
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        each = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        rolled = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            rolled = _mixed(rolled + each[i:len(words) - size + 1 + i])
        return np.unique(rolled)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One key per band, from a set that isn't empty."""
        bins = ((shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))  # the least of each bin
        least, filled = np.zeros(self.bins, np.uint64), np.zeros(self.bins, bool)
        least[bins[first]], filled[bins[first]] = shingles[first], True
        empty, source = np.flatnonzero(~filled), np.arange(self.bins)
        for start in range(0, len(self.lenders), 64):
            if not len(empty):
                break
            asked = self.lenders[start:start + 64, empty]
            lends = filled[asked]
            found = lends.any(0)
            source[empty[found]] = asked[lends.argmax(0)[found], np.flatnonzero(found)]
            empty = empty[~found]
        source[empty] = bins[0]
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in least[source].reshape(self.bands, self.rows).T:
            keys = _mixed(keys + column)
        return keys


def _sketches(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    def make():
        sketcher = Sketcher(words)

        def run(keys, texts):
            sets = [sketcher.shingles(t) for t in texts]
            return (keys, map(len, sets), [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    [sketcher.buckets(s).view(np.int64) if len(s) else [] for s in sets])
        return run

    return map_rows(docs, [F.col(key).cast("long").alias("id"), F.col(text).alias("text")], schema, make)


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int, key: str, text: str) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def make():
        sketcher = Sketcher(words)
        return lambda keys, texts: (keys, [sketcher.shingles(t).view(np.int64) for t in texts])

    wanted = keep_listed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), ids, "id")
    return map_rows(wanted, ["id", "text"], schema, make).dropDuplicates(["id"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike enough."""
    a, b = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = (pairs.join(a, "a").join(b, "b")
            .withColumn("common", F.size(F.array_intersect("sa", "sb"))))
    union = F.size("sa") + F.size("sb") - F.col("common")
    return both.filter(100 * F.col("common") >= percent * union).select("a", "b")


def _star_pairs(peers: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Pairs of a bucket's first ``hubs`` documents with the others of another component.

    Sets too different in size to be alike make no pair.
    """
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("meets"), "id"))
    chosen = peers.withColumn("_place", place).filter(F.col("_place") <= hubs).select(
        "bucket", F.col("id").alias("hub"), F.col("component").alias("_of_hub"), F.col("n_shingles").alias("_size"))
    alike = 100 * F.least("n_shingles", "_size") >= percent * F.greatest("n_shingles", "_size")
    return (peers.join(chosen, "bucket").filter((F.col("component") != F.col("_of_hub")) & alike)
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _pairs_by_edits(peers: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs that tie together all documents of a bucket that are alike and of different components.

    Documents that meet the same hub form a group, and the shingles that more than half of them have
    are its typical text. A document's edits are the shingles in which it differs from that text. Two
    documents with few enough edits are alike whatever those are; each such document is paired with
    the one that has least. All others are alike only if they share edits, so they meet through
    their rarest ones, and what a large group has in common brings nobody together.
    """
    hub = peers.groupBy("bucket").agg(F.max_by("id", F.struct("meets", -F.col("id"))).alias("hub"))
    members = peers.join(hub, "bucket").select("hub", "id", "component").distinct()
    mixed = members.groupBy("hub").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).filter("low < high")
    members = scratch.store("members", members.join(mixed.select("hub", "members"), "hub").join(sets, "id"))
    typical = (members.select("hub", "members", F.explode("shingles").alias("shingle")).groupBy("hub", "shingle")
               .agg(F.count(F.lit(1)).alias("n"), F.first("members").alias("members")).filter("2 * n > members")
               .groupBy("hub").agg(F.collect_list("shingle").alias("typical")))
    # A pair is alike if the sum of its needs is at most 2 * (100 + percent) * (number of edits in common).
    need = (100 + percent) * F.size("edits") - (100 - percent) * F.size("shingles")
    texts = scratch.store("edits", members.join(typical, "hub", "left")
                          .withColumn("typical", F.coalesce("typical", F.array().cast("array<bigint>")))
                          .withColumn("edits", F.concat(F.array_except("shingles", "typical"), F.array_except("typical", "shingles")))
                          .select("hub", "id", "component", "edits", need.cast("long").alias("need")))
    scratch.drop("members")
    least = texts.groupBy("hub").agg(F.min(F.struct("need", "id", "component")).alias("least"))
    plain = texts.drop("edits").join(least, "hub").filter("need + least.need <= 0 and component != least.component").select(
        F.least("id", "least.id").alias("a"), F.greatest("id", "least.id").alias("b"))

    each = texts.select("hub", "id", "component", "need", F.size("edits").alias("size"), F.explode("edits").alias("edit"))
    shared = each.groupBy("hub", "edit").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Edits of one document alone come before all others; they only take up places.
    known = (each.join(shared.filter("n > 1"), ["hub", "edit"]).groupBy("hub", "id", "component", "need", "size")
             .agg(F.array_sort(F.collect_list(F.struct("n", "edit", (F.col("low") < F.col("high")).alias("mixed")))).alias("known")))
    common = F.greatest(F.lit(1), F.ceil((F.col("need") + F.col("least.need")) / F.lit(2 * (100 + percent))))
    first = scratch.store("first", known.join(least, "hub").withColumn("places", F.size("known") - common + 1).filter("places > 0")
                          .select("hub", "id", "component", "need", F.col("least.component").alias("main"), F.size("known").alias("size"),
                                  F.posexplode(F.slice("known", F.lit(1), F.col("places").cast("int"))).alias("before", "s"))
                          .filter("s.mixed").select("hub", "id", "component", "need", "main", F.col("s.edit").alias("edit"),
                                                    (F.col("size") - F.col("before")).alias("left")))
    # Every pair has a side outside the component of the least edited document, which is mostly the large one.
    other = first.filter("component != main").select("hub", "edit", *(F.col(c).alias(f"_{c}") for c in ("id", "component", "need", "left")))
    # At the first edit that two documents share, all that they share is still left in both.
    met = first.join(other, ["hub", "edit"]).filter(
        (F.col("component") != F.col("_component")) & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("_id")))
        & (F.col("need") + F.col("_need") <= 2 * (100 + percent) * F.least("left", "_left")))
    return plain.unionAll(met.select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b"))).distinct()


def _undecided(peers: DataFrame, joined: DataFrame, scratch: Scratch) -> DataFrame:
    """``peers`` with their components as in ``joined``, in buckets that hold more than one."""
    peers = (peers.drop("component").join(joined, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    mixed = peers.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return scratch.store("peers", peers.join(mixed.select("bucket"), "bucket", "left_semi"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, hubs: int = 8, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard likeness of
    ``percent`` or more; ``component_id`` is the least key that links lead to, and the document with
    that key is kept. Documents without words are linked with nothing. Rows that repeat a key
    count as one document. Rows without a key have no component and are kept. Other columns
    are not read.
    """
    scratch = Scratch(docs.sparkSession)
    sketches = scratch.store("sketches", _sketches(docs, words, key, text))
    classes = (sketches.filter("n_shingles > 0 and id is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    # Classes of one document, nearly all of them, need no join.
    classes = classes.filter("n > 1").select("digest", "first")
    found = scratch.store("found", sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("first")))

    copies = found.filter("id != first").select("id").distinct()
    rows = (sketches.filter("n_shingles > 0 and id is not null").join(copies, "id", "left_anti")
            .select("id", "n_shingles", F.explode("buckets").alias("bucket")))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    peers = scratch.store("peers", rows.join(shared, "bucket"))
    scratch.drop("sketches")
    meets = peers.groupBy("id").agg(F.sum("n").alias("meets"))
    peers = scratch.store("peers", peers.drop("n").join(meets, "id").withColumn("component", F.col("id")))
    sets = scratch.store("sets", _shingle_sets(docs, peers, words, key, text))

    joined = components(_linked(_star_pairs(peers, 1, percent), sets, percent))
    peers = _undecided(peers, joined, scratch)
    more = _linked(_star_pairs(peers, hubs, percent), sets, percent)
    joined = components(more.unionAll(joined.select("id", "component")))
    peers = _undecided(peers, joined, scratch)
    more = _linked(_pairs_by_edits(peers, sets, percent, scratch), sets, percent)
    joined = components(more.unionAll(joined.select("id", "component")))
    scratch.drop("peers", "sets", "edits", "first")

    return (found.join(joined.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))

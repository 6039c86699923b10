"""Finding benchmark items inside documents by greedy string tiling.

Tiling covers an item with the longest matches first: each match marks its words in the
item and in the document, so none counts twice. The covered share of the item does not
depend on the order of the matches, so a passage whose sentences were moved is still found.
Matches are found by Karp-Rabin hashes of word windows, from long windows to short ones.

Only pairs that can reach the threshold are tiled. A tile of at least ``shortest`` words
starts with a run of that many words that both texts share, so the words that such shared
runs cover in the item bound its tiling from above.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keep_texts, map_rows

# Thai to Tibetan, Myanmar, Khmer, and Chinese and Japanese are written without spaces; each character counts as a word.
_UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(r"\w+")
WORD_OR_SIGN = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
# Items are joined in blocks of about so many bytes of text, which every executor can hold.
BLOCK_BYTES = 32 * 2**20
_BASE, _PRIME = 1_000_003, 2**61 - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (WORD if text.isascii() else WORD_OR_SIGN).findall(text)


def windows(words: list, used: list[bool], size: int):
    """Start and rolling hash of every window of ``size`` words without a used one."""
    top = pow(_BASE, size - 1, _PRIME)
    rolled = length = 0
    for i, word in enumerate(words):
        if used[i]:
            rolled = length = 0
            continue
        if length == size:
            rolled = (rolled - hash(words[i - size]) * top) % _PRIME
            length -= 1
        rolled = (rolled * _BASE + hash(word)) % _PRIME
        length += 1
        if length == size:
            yield i - size + 1, rolled


def tile(document: list, item: list, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in document, start in item, length)``, the longest first.

    Of equally long matches the one that starts first in the document wins, then the first
    in the item. No word lies in two tiles.
    """
    used_d, used_i, tiles = [False] * len(document), [False] * len(item), []
    size = max(shortest, len(item) // 2)
    while True:
        starts = defaultdict(list)
        for i, rolled in windows(item, used_i, size):
            starts[rolled].append(i)
        matches = []
        for d, rolled in windows(document, used_d, size) if starts else ():
            for i in starts.get(rolled, ()):
                if d and i and document[d - 1] == item[i - 1] and not used_d[d - 1] and not used_i[i - 1]:
                    continue  # part of the match that starts one word earlier
                n = 0
                while (d + n < len(document) and i + n < len(item) and document[d + n] == item[i + n]
                       and not used_d[d + n] and not used_i[i + n]):
                    n += 1
                if n >= size:
                    matches.append((-n, d, i))
        heapify(matches)
        while matches:
            n, d, i = heappop(matches)
            n = -n
            free = [not (used_d[d + k] or used_i[i + k]) for k in range(n)]
            if all(free):
                used_d[d:d + n] = used_i[i:i + n] = [True] * n
                tiles.append((d, i, n))
                continue
            # Longer tiles took a part; what they left competes by its own length.
            start = 0
            for open_, run in groupby(free):
                length = len(list(run))
                if open_ and length >= size:
                    heappush(matches, (-length, d + start, i + start))
                start += length
        if size == shortest:
            return tiles
        size = max(shortest, size // 2)


class ItemIndex:
    """The shared-run seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], shortest: int, threshold: float):
        self.shortest, self.threshold = shortest, threshold
        each = [(key, words_of(text)) for key, text in items]
        self.items = [(key, words) for key, words in each if len(words) >= shortest]
        self.short: dict[int, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for key, words in each:
            if 0 < len(words) < shortest:
                self.short[len(words)][tuple(words)].append(key)
        self.ids: dict[str, int] = {}
        seeds, places = [], []
        for n, (_, words) in enumerate(self.items):
            runs = self.runs(np.array([self.ids.setdefault(w, len(self.ids)) for w in words]))[1]
            seeds.append(runs)
            places += [(n, i) for i in range(len(runs))]
        every = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.seeds, self.places = every[order], np.array(places, np.int64).reshape(-1, 2)[order]
        # Most runs are no seed; one look at a table of the top bits of the seeds tells.
        self.shift = np.uint64(64 - max(16, 3 + len(every).bit_length()))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[self.top(every)] = True

    def top(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * _MIX) >> self.shift).astype(np.int64)

    def runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``shortest`` words that all occur in some item."""
        n = len(ids) - self.shortest + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        starts = np.flatnonzero(unknown[self.shortest:] == unknown[:n])
        rolled = np.zeros(len(starts), np.uint64)
        for i in range(self.shortest):
            rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX + ids[starts + i].astype(np.uint64) + np.uint64(1)
        return starts, rolled

    def leaks(self, text: str) -> list[tuple[int, float, int]]:
        """``(item, covered share, tiles)`` of every item that the text covers far enough."""
        words = words_of(text)
        return self.whole(words) + (self.tiled(words) if self.items else [])

    def whole(self, words: list[str]) -> list[tuple[int, float, int]]:
        """The items too short for tiles that occur as they are."""
        return [(key, 1.0, 1) for size, items in self.short.items()
                for run in sorted(items.keys() & set(zip(*(words[i:] for i in range(size))))) for key in items[run]]

    def tiled(self, words: list[str]) -> list[tuple[int, float, int]]:
        rolled = self.runs(np.array(list(map(self.ids.get, words, repeat(-1))), np.int64))[1]
        rolled = np.unique(rolled[self.maybe[self.top(rolled)]])
        if not len(rolled):
            return []
        low, high = np.searchsorted(self.seeds, rolled, "left"), np.searchsorted(self.seeds, rolled, "right")
        covered = defaultdict(set)
        for a, b in zip(low[high > low], high[high > low]):
            for n, i in self.places[a:b].tolist():
                covered[n].update(range(i, i + self.shortest))
        found = []
        for n in sorted(covered):
            key, item = self.items[n]
            if len(covered[n]) >= self.threshold * len(item):
                tiles = tile(words, item, self.shortest)
                share = sum(t[2] for t in tiles) / len(item)
                if share >= self.threshold:
                    found.append((key, share, len(tiles)))
        return found


def _indexes(benchmark: DataFrame, item: str, text: str, block_bytes: int, shortest: int, threshold: float) -> list:
    """For each block of the benchmark, a function that makes its index on an executor."""
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes

    def maker(block: int):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()  # about block_bytes
        shared = benchmark.sparkSession.sparkContext.broadcast(sorted(map(tuple, rows), key=lambda r: (r[0] is None, r)))
        return lambda: ItemIndex(shared.value, shortest, threshold)

    return [maker(block) for block in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shortest: int = 5, key: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: document key, item key, ``coverage`` (share of the item's words in tiles of at
    least ``shortest`` words; ``threshold`` or more) and ``n_tiles``. Words are compared
    without case and punctuation; in scripts without spaces each character is a word. An item of
    fewer words than ``shortest`` is one tile and must occur as a whole, so leave items out of
    ``benchmark`` that are everyday phrases. Null and empty texts contain nothing, and items without words match
    nothing. Equal items are all reported; repeated documents give repeated rows. Other columns are not read.

    The items go to the executors in blocks of about ``block_bytes``; a larger benchmark
    takes more passes over the documents, not more memory.
    """
    schema = pa.schema([(key, pa.int64()), ("leaks", pa.list_(pa.struct([("item", pa.int64()), ("coverage", pa.float64()),
                                                                       ("n_tiles", pa.int64())])))])
    found = None
    for index_of in _indexes(benchmark, item, item_text, block_bytes, shortest, threshold):
        def make(index_of=index_of):
            index = index_of()
            return lambda keys, texts: (keys, [[dict(zip(("item", "coverage", "n_tiles"), x)) for x in index.leaks(t)]
                                               for t in texts])

        part = map_rows(docs, [F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")], schema, make)
        found = part if found is None else found.unionAll(part)
    return found.select(key, F.inline("leaks")).withColumnRenamed("item", item)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shortest: int = 5, text: str = "text",
               item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, as ``find_leaks`` judges them."""
    for index_of in _indexes(benchmark, item, item_text, block_bytes, shortest, threshold):
        def make(index_of=index_of):
            index = index_of()
            return lambda t: not index.leaks(t)

        docs = keep_texts(docs, text, make)
    return docs

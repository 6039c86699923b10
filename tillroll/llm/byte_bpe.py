"""Byte-level BPE: texts to token ids and back, with a two-tier lookup.

Most pieces of a text are tokens themselves. A minimal perfect hash over the vocabulary
finds those in one probe; only the others are merged, on a linked list of byte ranges with
a heap of pair ranks.
"""

from __future__ import annotations

import hashlib
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.vocabulary import WordCache, read_ranks

_NO_RANK = 1 << 60
_POSITION = (1 << 32) - 1


class PerfectHash:
    """A minimal perfect hash: n keys fill n slots, and a lookup compares one key.

    Keys are dealt into small groups. Each group stores a displacement that sends all its
    keys to free slots; groups of one key name their slot directly.
    """

    def __init__(self, values: dict[bytes, int]):
        self.n = n = len(values)
        self.keys: list[bytes | None] = [None] * n
        self.values = array("q", bytes(8 * n))
        self.moves = array("q", bytes(8 * (n // 2 + 1)))
        groups: list[list[bytes]] = [[] for _ in self.moves]
        for key in values:
            groups[xxhash.xxh3_64_intdigest(key) % len(self.moves)].append(key)
        free = set(range(n))
        for g in sorted(range(len(groups)), key=lambda g: -len(groups[g])):
            if not groups[g]:
                break
            if len(groups[g]) == 1:
                slots, move = [free.pop()], None
                self.moves[g] = -slots[0] - 1
            else:
                hashes = [xxhash.xxh3_64_intdigest(key) for key in groups[g]]
                move = 0
                while len(set(slots := [self._slot(h, move) for h in hashes])) < len(slots) or not free.issuperset(slots):
                    move += 1
                self.moves[g] = move
                free.difference_update(slots)
            for key, slot in zip(groups[g], slots):
                self.keys[slot], self.values[slot] = key, values[key]

    def _slot(self, h: int, move: int) -> int:
        return ((h >> 32) + move * (h >> 8 & 0xFFFFFF | 1) + (move * move >> 3)) % self.n

    def get(self, key: bytes) -> int | None:
        if not self.n:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % len(self.moves)]
        slot = -move - 1 if move < 0 else self._slot(h, move)
        return self.values[slot] if self.keys[slot] == key else None


class ByteBPE(WordCache):
    """Encoder and decoder for a rank file. Ids are kept as little-endian 32-bit numbers."""

    join = staticmethod(b"".join)

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash, **bounds):
        super().__init__(**bounds)
        self.ranks, self.whole = ranks, whole
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def of_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        found = self.whole.get(raw)
        return found.to_bytes(4, "little") if found is not None else self.merge(raw)

    def merge(self, raw: bytes) -> bytes:
        """Ids of a piece that is no token: symbol i covers the bytes from i to end[i]."""
        n, rank_of = len(raw), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = [rank_of(raw[i:i + 2], _NO_RANK) for i in range(n - 1)] + [_NO_RANK]
        heap = [r << 32 | i for i, r in enumerate(rank) if r != _NO_RANK]
        heapify(heap)
        while heap:
            best = heappop(heap)
            i = best & _POSITION
            if rank[i] != best >> 32:
                continue  # one of the two was merged meanwhile
            gone = end[i]
            end[i], rank[gone] = end[gone], _NO_RANK
            if end[i] < n:
                before[end[i]] = i
            for at in (i, before[i]):
                if at >= 0:
                    right = end[at]
                    rank[at] = new = rank_of(raw[at:end[right]], _NO_RANK) if right < n else _NO_RANK
                    if new != _NO_RANK:
                        heappush(heap, new << 32 | at)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[raw[i:end[i]]])
            i = end[i]
        return array("I", ids).tobytes()


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_tokens``, ``ids`` and ``faithful``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``faithful`` tells that they decode to
    the bytes of the text. ``vocabulary`` is the path of a rank file with all 256 bytes; the
    planning process reads it and sends it to the executors. Null texts count as empty and
    give no ids. Strings of special tokens are ordinary text. Repeated rows give repeated
    results. Other columns are not read.
    """
    schema = pa.schema([(key, pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("faithful", pa.bool_())])

    def work(coder: ByteBPE):
        def run(keys, texts):
            ids = [coder.of_text(t) for t in texts]
            return keys, [len(i) // 4 for i in ids], ids, [coder.decode(i) == t.encode() for i, t in zip(ids, texts)]
        return run

    return _map_with_coder(docs, vocabulary, key, text, schema, work)


def decode_texts(tokens: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of token ids as ``encode_texts`` gives them: key and ``text``. Null ids give a null text.

    Ids that end within a character give the replacement character there. An id beyond the
    vocabulary is an error.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def make():
        coder = ByteBPE(ranks.value, PerfectHash({}))
        return lambda keys, every: (keys, [None if i is None else coder.decode(i).decode(errors="replace") for i in every])

    return map_rows(tokens, [F.col(key).cast("long").alias(key), F.col(ids).alias("ids")],
                    pa.schema([(key, pa.int64()), ("text", pa.string())]), make)


def round_trip_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode_texts``, but with digests of the ids and of the bytes that they decode to.

    Columns: key, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``. The digests are made
    beside the coder, so the ids need not travel back from Python.
    """
    schema = pa.schema([(key, pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def work(coder: ByteBPE):
        def run(keys, texts):
            ids = [coder.of_text(t) for t in texts]
            return (keys, [len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(coder.decode(i)).hexdigest() for i in ids])
        return run

    return _map_with_coder(docs, vocabulary, key, text, schema, work)


def _map_with_coder(docs: DataFrame, vocabulary: str, key: str, text: str, schema: pa.Schema, work) -> DataFrame:
    ranks = read_ranks(vocabulary)
    tables = docs.sparkSession.sparkContext.broadcast((ranks, PerfectHash(ranks)))
    return map_rows(docs, [F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")],
                    schema, lambda: work(ByteBPE(*tables.value)))

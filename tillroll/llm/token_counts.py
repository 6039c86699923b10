"""Counting the tokens of texts under a byte-pair vocabulary without making the tokens.

Every merge joins two neighbours into one, so the count of a piece is its number of bytes
minus its merges. The merges run on a linked list of symbols, and a heap gives the pair of
the lowest rank, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.vocabulary import WordCache, read_merges

_NO_RANK = 1 << 60
_POSITION = (1 << 32) - 1


class TokenCounter(WordCache):
    """Number of tokens per text, by the merges of a JSON vocabulary."""

    join = staticmethod(sum)

    def __init__(self, of_byte: list[int], ranks: dict[int, int], merged: list[int], special: list[str], **bounds):
        super().__init__(**bounds)
        self.of_byte, self.ranks, self.merged, self.special = of_byte, ranks, merged, special
        self.cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(self, text: str) -> int:
        """Tokens of a whole text. A special string in it is one token."""
        if any(s in text for s in self.special):
            return len(self.cut.findall(text)) + sum(self.count(part) for part in self.cut.split(text))
        return self.of_text(text)

    def of_piece(self, piece: str) -> int:
        ids = [self.of_byte[b] for b in piece.encode()]
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        # rank[i]: of the pair that starts at symbol i, as the list stands now.
        rank = [rank_of(a << 32 | b, _NO_RANK) for a, b in zip(ids, ids[1:])] + [_NO_RANK]
        heap = [r << 32 | i for i, r in enumerate(rank) if r != _NO_RANK]
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            best = heappop(heap)
            i, r = best & _POSITION, best >> 32
            if rank[i] != r:
                continue  # one of the two was merged meanwhile
            gone = after[i]
            ids[i], rank[gone], rank[i] = merged[r], _NO_RANK, _NO_RANK
            after[i] = right = after[gone]
            merges += 1
            if right < n:
                before[right] = i
                rank[i] = new = rank_of(ids[i] << 32 | ids[right], _NO_RANK)
                if new != _NO_RANK:
                    heappush(heap, new << 32 | i)
            left = before[i]
            if left >= 0:
                rank[left] = new = rank_of(ids[left] << 32 | ids[i], _NO_RANK)
                if new != _NO_RANK:
                    heappush(heap, new << 32 | left)
        return n - merges


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a byte-level JSON vocabulary; the process that plans the
    query reads it and sends it to the executors. Null texts count as empty (0 bytes, 0
    tokens). Repeated rows give repeated results. Other columns are not read.
    """
    tables = docs.sparkSession.sparkContext.broadcast(read_merges(vocabulary))
    schema = pa.schema([(key, pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def make():
        counter = TokenCounter(*tables.value)
        return lambda keys, sizes, texts: (keys, sizes, [counter.count(t) for t in texts])

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = map_rows(docs, [F.col(key).cast("long").alias(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                              whole.alias("text")], schema, make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

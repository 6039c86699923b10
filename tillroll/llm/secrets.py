"""Finding secrets in texts: known forms, and random strings that tokenise badly.

Known forms are credentials after a name such as ``token =``, access keys and long hex
strings. Beyond those, a vocabulary made from ordinary text packs words into few tokens but
needs almost one token per character or two for random strings. A long string with fewer
characters per token than a threshold is taken for a secret, unless it is a digest, a UUID
or an identifier.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, replace_texts
from tillroll.llm.vocabulary import SPLIT_PATTERN, read_ranks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
# Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Names in code and in paths: parts that are words or numbers, in one case or in camel case.
# A run of letters is never split again, so the time stays linear.
IDENTIFIER = re.compile(r"[_/+=-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[_/+=-]++)*+(?:[A-Z]?[a-z]{2,}+)*+(?:[A-Z]++|[0-9]++)?[_/+=-]*+")

# Where readable text may end and a key begin: parts of paths and assignments, then parts of names.
PARTS = (re.compile(r"[^/=]+"), re.compile(rf"{UUID.pattern}|[^_+-]+"))

MASK = "<secret>"


class SecretFinder:
    """Spans ``(start, kind, end)`` of the secrets in a text, in code points, end exclusive."""

    def __init__(self, ranks: dict[bytes, int], chars_per_token: float):
        import tiktoken

        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.chars_per_token = chars_per_token

    def base(self, text: str) -> list[tuple[int, int, int]]:
        """Secrets of the known forms, by start and then by kind."""
        found = []
        if "=" in text or ":" in text:
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        # A run of 32 hex digits lies within one word, so most texts need no search.
        if max(map(len, text.split()), default=0) >= 32:
            found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
        return sorted(found)

    def random(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Random strings outside the spans of ``base``."""
        if max(map(len, text.split()), default=0) < SHORTEST:
            return []
        starts, reach = [b[0] for b in base], [0, *accumulate((b[2] for b in base), max)]
        return [(start, 3, end) for m in CANDIDATE.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()
                for start, end in self.random_parts(text, m.start(), m.end())]

    def random_parts(self, text: str, start: int, end: int, parts: tuple[re.Pattern, ...] = PARTS) -> list[tuple[int, int]]:
        """The whole of ``text[start:end]`` if it looks random, else what does between its readable parts."""
        word = text[start:end]
        if len(word) < SHORTEST or is_known(word):
            return []
        if len(word) < self.chars_per_token * len(self.library.encode_ordinary(word)):
            return [(start, end)]
        if not parts:
            return []
        # A key may hold separators itself, so neighbours that are not readable stay together.
        runs, joined = [], False
        for m in parts[0].finditer(text, start, end):
            if is_known(m[0]):
                joined = False
            elif joined:
                runs[-1][1] = m.end()
            else:
                runs.append([m.start(), m.end()])
                joined = True
        return [span for run in runs for span in self.random_parts(text, *run, parts[1:])]


def is_known(word: str) -> bool:
    """Whether ``word`` is a digest, a UUID or an identifier."""
    return any(form.fullmatch(word) for form in (DIGEST, UUID, IDENTIFIER))


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each secret replaced; spans that overlap are replaced together."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame, vocabulary: str, chars_per_token: float = 2.0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts and spans of the secrets in its whole text.

    Columns: key, ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_sha256`` (digest
    of the listed spans of the first three kinds) and ``spans`` (all of them, listed as
    ``kind:start:end`` by start). Null texts count as empty and have none. ``vocabulary`` is
    the path of a rank file. Repeated rows give repeated results; other columns are not read.
    """
    schema = pa.schema([(key, pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()),
                        ("spans", pa.string())])

    def work(finder: SecretFinder):
        def run(keys, texts):
            base = [finder.base(t) for t in texts]
            every = [sorted(b + finder.random(t, b)) for t, b in zip(texts, base)]
            counts = [[sum(s[1] == k for s in spans) for spans in every] for k in range(len(KINDS))]
            return (keys, *counts, [hashlib.sha256(listed(b).encode()).hexdigest() for b in base],
                    [listed(spans) for spans in every])
        return run

    columns = [F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    return map_rows(docs, columns, schema, lambda: work(SecretFinder(ranks.value, chars_per_token)))


def mask_secrets(texts: DataFrame, vocabulary: str, chars_per_token: float = 2.0, text: str = "text") -> DataFrame:
    """``texts`` with every secret in the column ``text`` replaced by a mark; null stays null.

    All columns and rows stay as they are otherwise.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def make():
        finder = SecretFinder(ranks.value, chars_per_token)
        return lambda t: masked(t, sorted((base := finder.base(t)) + finder.random(t, base)))

    return replace_texts(texts, text, make)

"""Token ids as flat binary files that training jobs can map into memory.

A set of files is a folder with, per part,

* ``<name>.ids``: the token ids of its documents one after the other, unsigned
  little-endian, 16 bits wide if the vocabulary allows it, else 32;
* ``<name>.docs``: for each document two signed 64-bit numbers, its key and the position
  in ``.ids`` where it ends.

and ``parts.json``, which lists the parts in the order of the keys with the number of ids
before each of them. Parts are written by independent tasks; a repeated task writes new
files, and only files that ``parts.json`` lists count.
"""

from __future__ import annotations

import json
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, record_batch, steps
from tillroll.llm.vocabulary import WordCache, byte_letters

_PART = pa.schema([("first_key", pa.int64()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
_ENCODED = pa.schema([("part", pa.int32()), ("key", pa.int64()), ("ids", pa.binary())])
_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids_crc32", pa.int64())])


class LibraryIds(WordCache):
    """Ids as the tokenizers library gives them, kept by word.

    A byte-level vocabulary never joins bytes across the start of white space, so each
    word goes through the library's model once. Texts that hold a special string, and
    vocabularies of another kind, go through the library whole.
    """

    join = staticmethod(b"".join)

    def __init__(self, vocabulary: str, **bounds):
        from tokenizers import Tokenizer

        super().__init__(**bounds)
        self.library = Tokenizer.from_str(vocabulary)
        self.model = self.library.model
        self.dtype = width(self.library.get_vocab_size())
        self.code = np.dtype(self.dtype).char
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        parts = json.loads(vocabulary)
        self.special = [t["content"] for t in parts["added_tokens"]]
        kind = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and kind.get("type") == "ByteLevel"
                        and kind.get("use_regex", True) and not kind.get("add_prefix_space", True))

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return self.of_text(text)

    def of_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()


def width(n_ids: int) -> str:
    return "<u2" if n_ids <= 2**16 else "<u4"


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> str:
    """Write the ids of every text to a new folder under ``folder`` and return its path.

    ``folder`` must be one that the driver and all executors share. Documents lie in the
    order of their keys; repeated keys lie next to each other, ordered by their ids. ``end_id``
    follows each document, so a null or empty text gives that one id. Rows without a key
    come first, with key -2^63. An empty table gives no parts.

    Texts become ids where they are read, and only ids are shuffled. Which keys go to which part follows from
    the quantiles of the key column, so there are as many parts as the session has shuffle partitions.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    target = f"{folder.rstrip('/')}/token-files-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(target)
    store.create_dir(path, recursive=True)

    from tokenizers import Tokenizer

    dtype = width(Tokenizer.from_str(content.value).get_vocab_size())
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / n_parts for i in range(1, n_parts)] or [1.0]
    bounds = np.array(rows.agg(F.percentile_approx("key", cuts)).first()[0] or [], np.int64)

    def make():
        coder = LibraryIds(content.value)
        end = np.array([end_id], dtype).tobytes()
        return lambda keys, texts: (np.searchsorted(bounds, np.array(keys, np.int64)), keys, [coder.encode(t) + end for t in texts])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to, at = fs.FileSystem.from_uri(target)
        name, first, n_docs, n_ids = uuid.uuid4().hex, None, 0, 0
        ids_file = docs_file = None
        for _, keys, ids in steps(batches):
            if ids_file is None:
                first = keys[0]
                ids_file, docs_file = to.open_output_stream(f"{at}/{name}.ids"), to.open_output_stream(f"{at}/{name}.docs")
            ends = n_ids + np.cumsum([len(i) for i in ids], dtype=np.int64) // np.dtype(dtype).itemsize
            ids_file.write(b"".join(ids))
            docs_file.write(np.column_stack([np.array(keys, np.int64), ends]).astype("<i8").tobytes())
            n_docs, n_ids = n_docs + len(keys), int(ends[-1])
        if ids_file is not None:
            ids_file.close()
            docs_file.close()
            yield record_batch([[first], [name], [n_docs], [n_ids]], _PART)

    ordered = (map_rows(rows, ["key", "text"], _ENCODED, make).repartitionById(n_parts, "part")
               .sortWithinPartitions("key", "ids"))
    # One row per task comes back.
    parts = sorted(ordered.mapInArrow(write, "first_key long, name string, n_docs long, n_ids long").collect())
    before = accumulate((p.n_ids for p in parts), initial=0)
    listing = {"dtype": dtype,
               "parts": [p.asDict() | {"start": start} for p, start in zip(parts, before)]}
    with store.open_output_stream(f"{path}/parts.json") as out:
        out.write(json.dumps(listing).encode())
    return target


def read_listing(folder: str) -> dict:
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/parts.json") as file:
        return json.loads(file.read())


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of numbers, mapped into memory if it is local, else read."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a set of token files: one row per document with where its ids lie and their check sum.

    Columns: ``doc_id``, ``start`` (number of ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` over the ids as little-endian unsigned 32-bit numbers.
    """
    listing = read_listing(folder)
    dtype = listing["dtype"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts in steps(batches):
            for name, start in zip(names, starts):
                ids = map_file(folder, f"{name}.ids", dtype)
                keys, ends = map_file(folder, f"{name}.docs", "<i8").reshape(-1, 2).T
                begins = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(keys), 10_000):
                    some = slice(i, i + 10_000)
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins[some], ends[some])]
                    yield record_batch([keys[some], start + begins[some], (ends - begins)[some], sums], _DOCUMENT)

    parts = [(p["name"], p["start"]) for p in listing["parts"]]
    return (spark.createDataFrame(parts, "name string, start long").repartition(max(1, len(parts)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

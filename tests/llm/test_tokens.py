"""Token counts, ids and files against the public tokenizer libraries."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.tables import ODD, documents, prose
from tillroll.llm import byte_bpe, token_counts, token_files, vocabulary

PIECES = [" ", " ", "\n", "\n", "\t", "\r\n", "\xa0", "\x1c", "a", "b", "'s", "'re", "The", "!", ",", "12", "é", "日", "\x85", "²",
          "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + [prose(1, 300)] + ["".join(rng.choices(PIECES, k=rng.randint(1, 14))) for _ in range(3000)]


@pytest.fixture(scope="module")
def library_ids(texts):
    library = Tokenizer.from_file(vocabulary.tokenizer_file("byte_bpe_50k.json"))
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, texts, library_ids):
    got = token_counts.count_tokens(documents(spark, texts), vocabulary.tokenizer_file("byte_bpe_50k.json"), limit=100)
    expected = {(i, len((t or "").encode()), len(ids), len(ids) > 100) for i, (t, ids) in enumerate(zip(texts, library_ids), 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_ids_equal_the_library_and_decode(spark, texts):
    path = vocabulary.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=vocabulary.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode_texts(documents(spark, texts), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts, 1):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode_ordinary(text or ""), repr(text)
        assert rows[i].faithful and rows[i].n_tokens == len(rows[i].ids) // 4
    assert {r.doc_id: r.text for r in byte_bpe.decode_texts(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts, 1)}
    digests = byte_bpe.round_trip_digests(documents(spark, texts), path).collect()
    assert all(d.ids_sha256 == hashlib.sha256(rows[d.doc_id].ids).hexdigest() for d in digests)


def test_perfect_hash_fills_every_slot():
    values = {str(i).encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(values)
    assert None not in table.keys and all(table.get(k) == v for k, v in values.items())
    assert table.get(b"none") is None and byte_bpe.PerfectHash({}).get(b"a") is None


def test_files_hold_all_ids_in_order(spark, texts, library_ids, tmp_path):
    docs = documents(spark, texts).repartition(7)
    folder = token_files.write_token_files(docs, vocabulary.tokenizer_file("byte_bpe_50k.json"), str(tmp_path))
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    start = 0
    for row, (i, ids) in zip(rows, enumerate(library_ids, 1), strict=True):
        ids = np.array([*ids, 0], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    path = vocabulary.tokenizer_file("byte_bpe_50k.json")
    assert token_counts.count_tokens(none, path).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(none, path, str(tmp_path))).count() == 0
    assert byte_bpe.encode_texts(none, vocabulary.tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0

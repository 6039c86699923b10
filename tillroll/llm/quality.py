"""Text quality from subword embeddings that are learnt from labelled texts.

A text is the mean of learnt vectors, one for each hashed word and one for each of its hashed character
n-grams. A softmax layer on that mean gives the probability of good and of poor quality. Vectors and layer are
trained together by stochastic gradient descent.

Once both are fixed, it is known what each word adds to the odds, so scoring a text looks up one
number for each word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keep_texts, map_rows

BUCKETS = 2**16
NGRAMS = range(2, 5)
_KNOWN_WORDS, _KNOWN_PARTS = 200_000, 400_000  # what a task remembers
# Features of their own: the end of each text, so that an empty one has a feature, and a word
# that repeats the one before it.
_END, _AGAIN = 0, 1


def _bucket(part: str) -> int:
    return 2 + xxhash.xxh3_64_intdigest(part.encode()) % (BUCKETS - 2)


class _Known(dict):
    """Remembers what ``find`` gives for each key, within bounds: few n-grams make up most words."""

    def __init__(self, find: Callable[[str], object], most: int):
        self.find, self.most = find, most

    def __missing__(self, key: str):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.find(key)
        return value


def word_parts(word: str) -> list[str]:
    """The n-grams of a word with a mark at both ends. Case and signs matter."""
    marked = f"<{word}>"
    return [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]


def text_features(text: str, buckets: dict[str, int]) -> np.ndarray:
    """The buckets of a whole text, whose words end at white space."""
    words = text.split()
    found = [_END]
    for before, word in zip([None, *words], words):
        if word == before:
            found.append(_AGAIN)
        else:
            found.append(_bucket(f"={word}"))
            found += map(buckets.__getitem__, word_parts(word))
    return np.array(found, np.int32)


@dataclass(frozen=True)
class QualityModel:
    """What each feature adds to the log odds of good quality, and the odds of a text without any."""

    gains: np.ndarray
    offset: float

    def scorer(self):
        """A function from text to the probability of good quality."""
        gains = self.gains.tolist()
        parts = _Known(lambda part: gains[_bucket(part)], _KNOWN_PARTS)

        def gain_of(word: str) -> tuple[float, int]:
            found = word_parts(word)
            return gains[_bucket(f"={word}")] + sum(map(parts.__getitem__, found)), len(found) + 1

        known, again = _Known(gain_of, _KNOWN_WORDS), (gains[_AGAIN], 1)

        def score(text: str | None) -> float:
            total, count, before = gains[_END], 1, None
            for word in (text or "").split():
                gain, n = again if word == before else known[word]
                total += gain
                count += n
                before = word
            return 1 / (1 + float(np.exp(-np.clip(total / count + self.offset, -500, 500))))

        return score


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 5_000, features: int = 400, size: int = 8,
                        epochs: int = 10, rate: float = 0.1, key: str = "doc_id", text: str = "text",
                        label: str = "quality") -> QualityModel:
    """Learn from at most ``rows`` labelled texts, chosen by a hash of the key.

    Each gives ``features`` random draws from all of its features, so the driver, where the model is
    trained, receives at most ``rows * features`` numbers. Rows with a null label, and labels without a
    document, are left out. Without any labelled text the model scores everything 0.5.
    """
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).filter("label is not null")
              .orderBy(F.xxhash64("_key"), "_key", "label").limit(rows))
    schema = pa.schema([("key", pa.int64()), ("label", pa.int32()), ("drawn", pa.binary())])

    def make():
        buckets = _Known(_bucket, _KNOWN_PARTS)

        def drawn(value: str | None) -> bytes:
            found = text_features(value or "", buckets)
            return np.random.default_rng(len(found)).choice(found, features).tobytes()
        return lambda keys, labels_, texts: (keys, labels_, map(drawn, texts))

    found = map_rows(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key"),
                     [F.col("_key").cast("long").alias("_key"), "label", "_text"], schema, make).toArrow()
    # In one order, whatever the partitions, so that equal tables give equal models.
    found = found.sort_by([("key", "ascending"), ("label", "ascending"), ("drawn", "ascending")])
    drawn = np.frombuffer(b"".join(found["drawn"].to_pylist()), np.int32).reshape(-1, features)
    return _trained(drawn, found["label"].to_numpy(), size, epochs, rate)


def _trained(texts: np.ndarray, labels: np.ndarray, size: int, epochs: int, rate: float, batch: int = 16) -> QualityModel:
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    steps = epochs * -(-len(texts) // batch)
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            at, pace = order[start:start + batch], rate * (1 - done / steps)
            mean = vectors[texts[at]].mean(1)
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(at)), labels[at]] -= 1
            back = error @ layer.T
            layer -= pace * mean.T @ error
            bias -= pace * error.mean(0)
            np.subtract.at(vectors, texts[at].ravel(), np.repeat(pace * back / len(at), texts.shape[1], 0))
            done += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``score``, the probability that the text is good.

    The score depends on the whole text alone. Null texts count as empty. Repeated rows give repeated
    results. Other columns are not read.
    """
    schema = pa.schema([(key, pa.int64()), ("score", pa.float64())])

    def make():
        score = model.scorer()
        return lambda keys, texts: (keys, map(score, texts))

    return map_rows(docs, [F.col(key).cast("long").alias(key), F.col(text).alias("text")], schema, make)


def keep_good_texts(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more; rows with a null text stay."""
    def make():
        score = model.scorer()
        return lambda t: score(t) >= threshold

    return keep_texts(docs, text, make)

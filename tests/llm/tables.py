"""Small document tables for the tests. All texts are made up."""

DOCS = "doc_id bigint, text string, score double, shard string"


def documents(spark, texts, first=1):
    """Documents numbered from ``first``, with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts, first)], DOCS)


def prose(seed: int, words: int) -> str:
    import random

    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


ODD = [None, "", " ", "\n\n", "a", "the same text", "the same text", "é日本 ½ ²\x00\x1f\x85\u3000x", "x" * 50_000,
       "don't  stop\r\n\tnow   ", "<|endoftext|> a<|endoftext|>"]

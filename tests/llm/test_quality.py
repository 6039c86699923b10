"""Quality of made-up texts that the model has not seen."""

import random

from tests.llm.tables import ODD, documents, prose
from tillroll.llm import quality


def junk(seed):
    text = prose(seed, 60)
    return random.Random(seed).choice([text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), "again " * 80])


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int, text string")


def test_unseen_texts_are_told_apart(spark):
    texts = [prose(i, 80) if i % 3 else junk(i) for i in range(1, 601)]
    labels = labelled(spark, [(i, int(i % 3 > 0), "x") for i in range(1, 401)] + [(2, None, "x"), (9999, 1, "no document")])
    docs = documents(spark, texts)
    model = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 600 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(401, 601))
    kept = {r.doc_id for r in quality.keep_good_texts(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.3}


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, [*ODD, *ODD])
    few = quality.train_quality_model(docs, labelled(spark, [(6, 1, "x"), (9, 0, "x")]))
    scores = [r.score for r in sorted(quality.score_quality(docs, few).collect())]
    assert len(scores) == 2 * len(ODD) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert quality.keep_good_texts(documents(spark, [None]), few, 1.0).count() == 1
    none = quality.train_quality_model(docs, labelled(spark, []))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), few).count() == 0


def test_equal_tables_give_equal_models(spark):
    docs = documents(spark, [prose(i, 30) if i % 2 else junk(i) for i in range(1, 41)])
    labels = labelled(spark, [(i, i % 2, "x") for i in range(1, 41)])
    one, two = (quality.train_quality_model(d, labels) for d in (docs, docs.repartition(7)))
    assert (one.gains == two.gains).all() and one.offset == two.offset

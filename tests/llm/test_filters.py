"""Secrets, toxicity, benchmark leaks and URL verdicts. Credentials, insults and URLs are made up."""

import random

import pytest

from tests.llm.tables import ODD, documents, prose
from tillroll.llm import secrets, string_tiling, toxicity, url_filter
from tillroll.llm.vocabulary import tokenizer_file

RANDOM = "q7Zp0XvK3mT9bLr2WcY8nHs4JdG6fQa1"  # made up


def test_secret_spans(spark):
    # All of these are made up.
    texts = ["é token = \"abcdefgh\" x", "TOKEN:short", "AKIA0123456789AB AKIA01", "f" * 32, f"see {RANDOM}.", "get_user_name_by_index_number",
             "password=" + "0" * 40, *ODD]
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = {r.doc_id: r for r in secrets.scan_secrets(documents(spark, texts), path).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].spans for i in range(1, 8)] == [
        "assign:2:19", "", "access:0:16", "hex:0:32", f"random:4:{4 + len(RANDOM)}", "", "assign:0:49,hex:9:49"]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(documents(spark, texts), path).collect()}
    assert masked[1] == "é <secret>\" x" and masked[7] == "<secret>" and masked[8] is None and masked[2] == texts[1]


def test_random_strings_without_digits_and_behind_readable_text(spark):
    # All keys are made up.
    letters, short, slashed = "qZpKvXmTbLrWcYnHsJdG", "PdVKsb1DS2S5yXB62gin", "28F9teLbm/zLjc1t73xCG"
    front = "/download/attachments/"
    hidden = [(letters, "", ""), (short, front, ""), (short, front, "/index/page"), (slashed, front, ""),
              (short, "production_download_attachments_", "")]
    readable = [front + "index", front + "0f8fad5b-d9cb-469f-a165-70867728950e", "-" * 40, "someLongNameOfAnotherThing"]
    texts = [f"see {before}{key}{after} now" for key, before, after in hidden] + readable
    rows = {r.doc_id: r.spans for r in secrets.scan_secrets(documents(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    expected = [f"random:{4 + len(before)}:{4 + len(before + key)}" for key, before, _ in hidden] + [""] * len(readable)
    assert [rows[i] for i in range(1, len(texts) + 1)] == expected


def test_tiles_find_moved_passages():
    a, b, c = prose(1, 12).split(), prose(2, 12).split(), prose(3, 30).split()
    assert string_tiling.tile(c + b + c[:5] + a, a + b, 5) == [(30, 12, 12), (47, 0, 12)]
    assert string_tiling.tile(a[:4] + c, a, 5) == []


def brute_tiles(document, item, shortest):
    """The same tiling by comparing all pairs of places."""
    used_d, used_i, tiles = set(), set(), []
    while True:
        best = (shortest - 1, 0, 0)
        for d in range(len(document)):
            for i in range(len(item)):
                n = 0
                while (d + n < len(document) and i + n < len(item) and document[d + n] == item[i + n]
                       and d + n not in used_d and i + n not in used_i):
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        n, d, i = best
        if n < shortest:
            return tiles
        used_d.update(range(d, d + n))
        used_i.update(range(i, i + n))
        tiles.append((d, i, n))


def test_tiles_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        document, item = (rng.choices("abc", k=rng.randint(0, 25)) for _ in range(2))
        assert string_tiling.tile(document, item, 2) == brute_tiles(document, item, 2), (document, item)


def test_leaks(spark):
    items = [prose(i, 30) for i in range(20)]
    halves = items[3].split()
    docs = documents(spark, [f"{prose(90, 50)} {items[0].upper()}! {prose(91, 9)}", " ".join(halves[15:] + ["and"] + halves[:15]),
                             " ".join(halves[:20]), *ODD])
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")], "item_id bigint, text string")
    for size in (10**9, 500):  # in one block and in several
        found = string_tiling.find_leaks(docs, benchmark, block_bytes=size).collect()
        assert sorted(map(tuple, found)) == [(1, 0, 1.0, 1), (2, 3, 1.0, 2)]
        kept = string_tiling.drop_leaks(docs, benchmark, block_bytes=size)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(3, 4 + len(ODD)))
    assert string_tiling.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_short_and_unspaced_items(spark):
    clause = "甲乙丙丁戊己庚辛壬癸子丑寅卯辰巳午未申酉戌亥"
    docs = documents(spark, [f"前文{clause}後文", f"{clause[12:]}，又{clause[:12]}", clause[:12], "He said: Green seven, lamp!", "green lamp seven", *ODD])
    benchmark = spark.createDataFrame([(1, clause), (2, "green seven lamp"), (3, "green  SEVEN lamp?"), (4, "?!"), (5, "")],
                                      "item_id bigint, text string")
    found = string_tiling.find_leaks(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 1), (2, 1, 1.0, 2), (4, 2, 1.0, 1), (4, 3, 1.0, 1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    # Made-up insults; "grublike" is harmless.
    rows = [(f"{prose(i, 40)} {('grub', 'snarf')[i % 2]} {prose(-i, 5)} grub", 1) for i in range(60)]
    rows += [(f"{prose(1000 + i, 60)} {'grublike ' * 3}", 0) for i in range(200)] + [(None, 1), ("x", None)]
    return toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))


def test_toxicity(spark, lexicon):
    texts = [f"{prose(5, 30)} you grub, you snarf", f"{prose(6, 30)} you gru\u0431 yes gr\u03c5b", f"{prose(7, 30)} 5narf sn4rf", prose(8, 30),
             f"{prose(9, 30)} grublike", *ODD]
    assert toxicity.folded("Sn4rf, $narf! 2024 \u0430b") == " snarf snarf ab "
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts), lexicon).collect()}
    assert scores[1] > 0.5 and scores[3] > 0.5 and all(0 <= s < 0.5 for i, s in scores.items() if i > 3)
    assert len(scores) == len(texts)
    kept = toxicity.drop_toxic(documents(spark, texts), lexicon)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, s in scores.items() if s < 0.5)


def test_substitutes_at_the_edges_of_words():
    # Made-up insults in made-up spellings.
    lexicon = toxicity.Lexicon({" snarfles ": 5.0}, frozenset())
    machine = lexicon.automaton()
    for text in ["5narfle5", "snarfle$", '"5narfles"', "(5narfle5!)", "snarfles1", "snarfles!!1!", "2024snarfles", "so snarfle5, 5narfles 100"]:
        assert lexicon.evidence(text, machine) == 5.0 * text.count("narfle"), text
    assert toxicity.folded("in 1745 or 55 $ !") == " in or "


def test_lexicon_without_labels_is_empty(spark):
    empty = toxicity.learn_lexicon(spark.createDataFrame([("a b", 0)], "text string, toxic int"))
    assert toxicity.score_toxicity(documents(spark, ["a"]), empty).first().score < 1e-9


def test_url_verdicts(spark):
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    urls = ["https://A.Example.ORG/en/12?q", "http://example.org/en/2", "http://notexample.org", "http://best-casino-bonus.com/en/1",
            "http://gardenhistory.net/en/1#x://y", None, "nothing", "x://"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(pages, model, ["org/"], ["example.org/en/1"]).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"),
                   ("notexample.org", "", None, "allow"), ("best-casino-bonus.com", "/en/1", None, "block"),
                   ("gardenhistory.net", "/en/1", None, "allow"), *[("", "", None, "allow")] * 3]


def test_url_model_on_held_out_urls(spark):
    from pyspark.sql import functions as F

    rows = url_filter.labelled_urls(spark).withColumn("held", F.pmod(F.crc32(F.encode("url", "UTF-8")), F.lit(4)) == 0).cache()
    model = url_filter.train_url_model(rows.filter("not held"))
    judged = url_filter.judge_urls(rows.filter("held"), model, [], [], key="label").collect()
    assert sum((r.verdict == "block") == (r.label == 1) for r in judged) >= 0.75 * len(judged)


def test_long_names_take_no_time():
    """Made-up strings that an identifier pattern could split in very many ways."""
    assert secrets.IDENTIFIER.fullmatch("a" * 5000 + "1x") is None
    assert secrets.IDENTIFIER.fullmatch("some_Long-12/" + "wordPart" * 50)

"""Near duplicates, components, fingerprints and shards against brute force."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

from tests.llm.tables import ODD, documents, prose
from tillroll.llm import near_duplicates, order_minhash, sharding
from tillroll.llm.components import components


def least_reachable(nodes, links):
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    expected = least_reachable({n for link in links for n in link}, links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: c for n, c in expected.items() if any(n in link and link[0] != link[1] for link in links)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("qrstuvw") * 5 if rng.random() < share else w for w in text.split())


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = [*ODD, "A B", "a b", "a  b\n"]
    for i in range(25):
        base = prose(i, 20 + 8 * i)
        texts += [base, base.upper(), *(edited(base, 0.02 * k, 100 * i + k) for k in range(6))]
    for size in (2, 5):
        sets = {i: shingles(t, size) for i, t in enumerate(texts, 1)}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        expected = least_reachable(sets, links)
        rows = near_duplicates.group_near_duplicates(documents(spark, texts), words=size).collect()
        assert {tuple(r) for r in rows} == {(i, len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_near_duplicates_among_many_close_texts(spark):
    """Texts around the threshold, and texts that only share a long passage, with hardly any hubs."""
    base, passage = prose(1, 300), prose(2, 200)
    texts = [edited(base, 0.03 + 0.0003 * k, k) for k in range(150)] + [f"{passage} {prose(50 + k, 70)}" for k in range(100)]
    sets = {i: shingles(t, 2) for i, t in enumerate(texts, 1)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = least_reachable(sets, links)
    assert 105 < len(set(expected.values())) < 245
    rows = near_duplicates.group_near_duplicates(documents(spark, texts), words=2, hubs=1).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_near_duplicates_of_repeated_rows_and_none(spark):
    docs = documents(spark, [prose(1, 9), prose(2, 9)])
    rows = near_duplicates.group_near_duplicates(docs.unionAll(docs)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in rows) == [(1, 1, True)] * 2 + [(2, 2, True)] * 2
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    texts = [*ODD, *(prose(i, 200) for i in range(40))]
    rows = {r.doc_id: r for r in order_minhash.compare_with_edit(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts, 1):
        text, following = text or "", texts[(i - 2) % len(texts)] or ""
        third = len(text) // 3
        changed = text[:len(text) - third] + following[:third]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        if i > len(ODD) + 1:
            assert 0.05 < rows[i].near_edited < 0.6 and rows[i].near_next < 0.05
    assert rows[6].fingerprint == rows[7].fingerprint and rows[7].near_next == 1.0
    plain = {r.doc_id: r.fingerprint for r in order_minhash.fingerprints(documents(spark, texts)).collect()}
    assert plain == {i: r.fingerprint for i, r in rows.items()}
    assert order_minhash.compare_with_edit(documents(spark, [])).count() == 0


def test_fingerprints_notice_order():
    method = order_minhash.OrderMinHash()
    first, second = prose(1, 150), prose(2, 150)
    swapped = order_minhash.likeness(method.signature(f"{first} {second}"), method.signature(f"{second} {first}"))
    assert 0.2 < swapped < 0.8  # the k-mers are nearly the same, half of the pairs change order


def test_shards(spark):
    texts = [*ODD, *(prose(i, 3) for i in range(3000))]
    rows = sharding.assign_shards(documents(spark, texts), [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw)) and r.grown_shard in (r.shard, 3)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = {k: len(s) / len(rows) for k, s in slots.items()}
    assert abs(share[0] - 0.25) < 0.04 and abs(share[2] - 0.5) < 0.04
    assert abs(Counter(r.grown_shard for r in rows)[3] / len(rows) - 0.2) < 0.04
    twice = documents(spark, ["a"]).unionAll(documents(spark, ["a"]))
    assert sorted(r.slot for r in sharding.assign_shards(twice, [1.0]).collect()) == [0, 1]

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import near_duplicates, packed
from epitally.llm.components import connected_components
from epitally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates, shingles, signatures


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def alike(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def brute(texts, least=0.8):
    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and alike(bags[i], bags[j]) >= least and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_equals_brute_force(docs_of):
    rng = random.Random(1)
    made = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    texts = [None, None, "", " ", "a b", "a  b", "a b c", "x " * 400, "x " * 410, "x " * 900]
    for n in (12, 60, 60, 200, 400):
        base = made(n)
        for _ in range(14):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(n)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    texts += texts[-4:] + [" ".join(made(80)) for _ in range(20)]
    rows = {r.doc_id: r for r in find_near_duplicates(docs_of(texts).selectExpr("*", "1 as node", "2 as root")).collect()}
    expected = brute(texts)
    assert [rows[i].group_id for i in range(len(texts))] == expected
    assert all(rows[i].group_size == expected.count(g) for i, g in enumerate(expected))
    assert find_near_duplicates(docs_of(texts).limit(0)).count() == 0


def test_large_bucket_equals_brute_force(docs_of):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(80))] * 2
    for _ in range(90):  # copies of copies, so that many are just below or above the limit
        own = rng.choice(texts).split()
        for _ in range(rng.randrange(1, 4)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(own[: rng.randrange(74, 81)]))
    expected = brute(texts)
    assert len(set(expected)) > 5
    for small_bucket in (0, 10, 1000):
        rows = find_near_duplicates(docs_of(texts), random=0, small_bucket=small_bucket).collect()
        assert [r.group_id for r in sorted(rows, key=lambda r: r.doc_id)] == expected


def test_contained_text_at_the_limit_is_compared(spark):
    short = " ".join(f"w{i}" for i in range(84))
    long = short + "".join(f" own{i}" for i in range(20))
    assert alike(bag(short), bag(long)) == 0.8
    texts = spark.createDataFrame([(b"a", short), (b"b", long)], "node binary, text string")
    members = texts.selectExpr("node", "node as root", "node = X'62' as outside")
    pairs = near_duplicates._with_rare_runs(members, texts, 0.8).distinct()
    assert [(bytes(p.a), bytes(p.b)) for p in pairs.collect()] == [(b"a", b"b")]


def test_one_of_each_group_stays(docs_of):
    long = " ".join(f"w{i}" for i in range(100))
    texts = [None, "", None, long, long + " more", "own words only", long]
    docs = docs_of(texts)
    docs = docs.unionAll(docs).selectExpr("*", "1 as node", "2 as stays")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 1, 2, 2, 3, 5]


def test_signatures_are_unbiased():
    rng = random.Random(2)
    for _ in range(4):
        a = [rng.choice("abcdefgh") for _ in range(300)]
        b = a[:150] + [rng.choice("abcdefgh") for _ in range(150)]
        texts = packed.pack(pa.array([" ".join(a), " ".join(b)]))
        found = signatures(*shingles(texts), 2, 4096)
        assert (found[0] == found[1]).mean() == pytest.approx(alike(bag(" ".join(a)), bag(" ".join(b))), abs=0.035)
    counts = np.array([1, 7, 1000, 3, 900])
    found = signatures(np.array([0, 0, 0, 1, 1]), np.array([5, 6, 7, 6, 7], np.uint64), counts, 2, 4096)
    assert (found[0] == found[1]).mean() == pytest.approx(903 / 1008, abs=0.03)


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(80), 100 + rng.randrange(80)) for _ in range(60)] + [(5, 5), (0, 1)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {n: n for ab in links for n in ab}
    for a, b in links * 80:
        group[a] = group[b] = min(group[a], group[b])
    for a in roots:
        for b in roots:
            assert (roots[a] == roots[b]) == (group[a] == group[b])


def test_memory_of_comparing_does_not_grow_with_the_batch():
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(map(str, rng.integers(0, 10**6, 700))) for _ in range(2400)])

    def peak(column):
        tracemalloc.start()
        assert all(near_duplicates.alike(column, column))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    near_duplicates.alike(texts[:300], texts[:300])  # tables that are made once
    assert peak(texts) < 1.3 * peak(texts[:600])


def test_each_text_is_compared_with_the_one_beside_it():
    others = pa.array(["a b c d e f", "a b c d e f", None, "g h i j k l", "a b c d e f"])
    texts = pa.array(["a b c d e f", "x b c d e y", "a b", "g h i j k l", "g h i j k l"])
    assert near_duplicates.alike(texts.slice(3), others.slice(3)) == [True, False]
    assert near_duplicates.alike(texts.take([0, 1, 3, 4]), others.take([0, 1, 3, 4])) == [True, False, True, False]

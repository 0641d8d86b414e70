"""Links between similar sets of word runs, against comparing all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import packed, shingle_join


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(texts, percent):
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1, 1])] = [f"new{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return " ".join(words)


def made_up_texts():
    """Groups of edited copies of different lengths, chains of edits, and texts from a few sentences."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two", "ONE two", "É one two", "é one two", "a b c", "A b C", "a  b\tc", "a b c d"]
    for length in (11, 12, 13, 30, 130, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(1 + length // 25)) for _ in range(12)]
        texts += [" ".join(base[: length - k]) for k in range(4)]
        for _ in range(4):  # each an edit of the last
            base = edited(rng, base, 1 + length // 90).split()
            texts.append(" ".join(base))
    pool = [" ".join(f"s{rng.randrange(500)}" for _ in range(12)) for _ in range(12)]
    texts += [" ".join(rng.sample(pool, 10)) for _ in range(60)]
    rng.shuffle(texts)
    return texts + texts[:9]


@pytest.mark.parametrize("percent", [90, 80])
def test_equals_comparing_all_pairs(docs_of, percent):
    texts = made_up_texts()
    docs = docs_of(texts).selectExpr("*", "1 as node", "2 as n_shingles", "3 as keys").repartition(3)
    found = shingle_join.link_similar(docs, percent)
    assert sorted(map(tuple, found.collect())) == plain_components(texts, percent)


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for size in (9, 10, 14, 19, 20, 21, 95, 333, 1000):
        for _ in range(20):
            base = rng.integers(0, 2**64, size, np.uint64)
            cut = int(rng.integers(0, size // 10 + 1))
            sets = [np.sort(base), np.sort(base[cut:])]
            both = shingle_join.part_keys(np.concatenate(sets), np.array([0, size, 2 * size - cut]))
            if cut and 100 * (size - cut) >= 90 * size:
                assert len(np.intersect1d(*both))


def test_very_long_texts_and_an_empty_table(docs_of):
    long = " ".join(f"word{i % 7001} and{i % 1009}" for i in range(150_000))
    docs = docs_of([long, long + " end", "short"])
    assert [r.component_id for r in sorted(shingle_join.link_similar(docs).collect())] == [0, 0, 2]
    assert shingle_join.link_similar(docs.limit(0)).count() == 0


def test_runs_are_counted_once_in_any_case():
    texts = packed.pack(pa.array(["a B c A b C a b c", "x"]))
    assert np.diff(shingle_join.shingle_sets(texts)[1]).tolist() == [3, 1]


def test_all_keys_are_let_go_before_texts_are_compared(docs_of, monkeypatch):
    link, held = shingle_join.link_groups, []

    def watched(*tables):
        held.extend(name for table in tables if hasattr(table, "columns") for name in table.columns)
        return link(*tables)

    monkeypatch.setattr(shingle_join, "link_groups", watched)
    found = shingle_join.link_similar(docs_of(["a b c d", "A b c d", "e"]))
    assert sorted(r.component_id for r in found.collect()) == [0, 0, 2]
    assert held and "keys" not in held

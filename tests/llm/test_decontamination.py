import random
import re

import pytest

from epitally.llm.decontamination import find_contamination, remove_contaminated, with_verdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for s in range(max(len(w) - size, 0) + 1 if w else 0):
            window = w[s : s + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("portion", [900, 10_000])
def test_equals_brute_force(spark, docs_of, portion):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "x9", "the"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 2, 5, 12, 13, 14, 30]))) for i in range(2, 30)] + [(0, None), (1, ".."), (40, "one, TWO")]
    texts = [None, "", "  ", "one two", "One-two three"]
    for _ in range(60):
        inner = rng.choice(items[:28])[1] or ""
        texts.append(f"{some(rng.randrange(60))}, {inner}! {some(rng.randrange(600))}")
    texts += texts[-2:]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = with_verdict(find_contamination(docs_of(texts), benchmark, portion_chars=portion)).collect()
    assert len(found) == len(texts)
    for r in found:
        n, hit, names = brute(texts[r.row.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, names)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_empty_tables_and_clashing_columns(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = docs_of(["a b c", None]).selectExpr("*", "1 as hits", "2 as items", "3 as n_hit", "4 as row")
    kept = remove_contaminated(docs, none)
    assert kept.columns == docs.columns and kept.count() == 2
    some = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert [r.doc_id for r in remove_contaminated(docs, some).collect()] == [1]
    assert remove_contaminated(docs.limit(0), some).count() == 0


def test_items_without_an_id_count(spark, docs_of):
    items = spark.createDataFrame([(None, "b c"), (None, "x y"), (7, None)], "item_id long, text string")
    found = find_contamination(docs_of(["a b c x y", "a"]), items).collect()
    assert {r.row.doc_id: (r.hits, r["items"]) for r in found} == {0: ([1, 5], [""]), 1: ([], [])}

import random
from collections import Counter

import pytest

from epitally.llm import repeated_passages
from epitally.llm.repeated_passages import remove_repeated_passages


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    often = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    for b in raw:
        gone = {j for i in range(len(b) - length + 1) if often[b[i : i + length]] > 1 for j in range(i, i + length)}
        yield bytes(x for i, x in enumerate(b) if i not in gone), len(b), len(gone), sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("most_sorted", [4_000_000, 2_000])
def test_equals_brute_force(docs_of, most_sorted):
    rng = random.Random(1)
    made = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [made(n) for n in (190, 199, 200, 201, 260, 700)]
    texts = [None, "", "short", "x" * 199, "x" * 200, "ab" * 300, "é" * 150, made(3000)]
    for _ in range(60):
        texts.append("".join(rng.choice([made(rng.randrange(300)), rng.choice(shared)[rng.randrange(5) :]]) for _ in range(rng.randrange(1, 5))))
    texts += texts[-3:] + [texts[7][500:900]]
    rows = {r.doc_id: r for r in remove_repeated_passages(docs_of(texts).selectExpr("*", "1 as node", "2 as ranges"), most_sorted=most_sorted).collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(brute(texts, 200)):
        assert (bytes(rows[i].kept), rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == expected, i


def test_cells_of_copies_are_sorted_once(docs_of, monkeypatch):
    sort_cells, seen = repeated_passages._sort_cells, []
    monkeypatch.setattr(repeated_passages, "_sort_cells", lambda pieces, length: seen.append(pieces) or sort_cells(pieces, length))
    rng = random.Random(2)
    text = "".join(rng.choice("abcde ") for _ in range(900))
    texts = [text] * 40 + [text[:450] + "X" + text[451:]]
    rows = sorted(remove_repeated_passages(docs_of(texts).repartition(6)).collect())
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows] == list(brute(texts, 200))
    cells = seen[0].select("key", "content")
    assert 1 < cells.count() == cells.distinct().count()


def test_empty_table(docs_of):
    assert remove_repeated_passages(docs_of(["a"]).limit(0)).count() == 0

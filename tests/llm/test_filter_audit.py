"""The audit of filters against running every order of them."""

import random
import re
from itertools import permutations

from epitally.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, part int, digest int"


def plain_audit(rows, labels):
    """Applies every order to the documents themselves."""
    texts, fails = {}, {}
    for i, text, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in texts,
        }
        texts.setdefault(text, i)
    out = {}
    for part in {s or "" for _, _, s in rows}:
        own = [i for i, _, s in rows if (s or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                share[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(fails[i][f] for i in own) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return out


def test_equals_running_every_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "Ab", "É" * 49 + "A"]
    for _ in range(60):
        text = " ".join(rng.sample(words, rng.choice([150, 250])) + [rng.choice(["x", "W" * 40, "50 %", "y"])])
        texts += [text] * rng.choice([1, 1, 3])
    texts += [" ".join(words[:80]) + " the" * n for n in (79, 80, 81, 160)]
    rng.shuffle(texts)
    rows = [(i, t, rng.choice(["web", "books", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in rng.sample(range(len(rows)), 60)}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    assert len(found) == 3 * 600
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == plain_audit(rows, labels)


def test_repeated_rows_long_texts_and_an_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(400_000))
    docs = spark.createDataFrame([(1, long, "a", 0, 0), (1, long, "a", 0, 0), (None, long, "a", 0, 0)], SCHEMA)
    marks = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, marks).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.unique_fails) == (1, 2, 2)
    assert audit_filters(docs.limit(0), marks).count() == 0

import random
import re
from collections import Counter

import numpy as np

from epitally.llm import boosted_trees
from epitally.llm.quality_rules import fit_rules, judge_quality


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    repeat = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat)


def test_counts_equal_brute_force(spark, docs_of):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "a", "a\r\na\r\na", "é ü\n é ü\né ü", "x " * 50]
    for n in range(150):
        texts.append("".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n", " ", "\x0b", "日", "a b\n"]) for _ in range(n * 3)))
    docs = docs_of(texts + texts[-3:])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = judge_quality(docs, fit_rules(docs, labels)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        own = brute((texts + texts[-3:])[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r.base_failed and r.kept)


def test_no_labels(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = docs_of(["one two three four five six seven eight nine ten eleven"])
    assert judge_quality(docs, fit_rules(docs, none)).collect()[0].kept
    assert judge_quality(docs.limit(0), fit_rules(docs.limit(0), none)).count() == 0


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3)).astype(float)
    y[rng.random(3000) < 0.05] = 1
    model = boosted_trees.fit(x[:2000], y[:2000], np.array([-1, 1, 0]))
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    for f, way in ((0, -1), (1, 1)):
        line = np.repeat(rng.random((200, 1, 3)), 50, axis=1)
        line[:, :, f] = np.linspace(0, 1, 50)
        steps = np.diff(model.score(line.reshape(-1, 3)).reshape(200, 50), axis=1)
        assert (steps * way >= -1e-12).all()

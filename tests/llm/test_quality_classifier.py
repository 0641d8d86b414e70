import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from epitally.llm import packed, quality_classifier
from epitally.llm.quality_classifier import fit_quality, fit_word_vectors, quality_scores, score_quality


def text(rng, good):
    own = ["".join(rng.choice(["ka", "lo", "mi", "ré", "tan", "us"]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
    if good:
        return " ".join(own) + "."
    return rng.choice([" | ".join(own), "!! ".join(own).upper(), " ".join(own[:1] * 80)])


def test_held_out_accuracy_and_odd_rows(spark, docs_of):
    rng = random.Random(1)
    made = [(i, text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, q) for i, _, q in made if i < 600] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = docs_of([t for _, t, _ in made] + [None, "", " ", made[1][1]]).selectExpr("*", "1 as score")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 904 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == bool(q) for i, _, q in made[600:]) >= 285
    assert scores[900] == scores[901] and scores[903] == scores[1]
    none = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.limit(0), none).count() == 0


def test_word_vectors_sum_the_neighbours_of_all_texts(docs_of):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["ka", "lo", "mi", "ré", "tan", "Us"], k=rng.randrange(1, 40))) for _ in range(60)]
    texts += ["ka, lo!! mi" * 3, "ka " * 200_000, "rare", None, ""]
    vectors = fit_word_vectors(docs_of(texts).repartition(3))
    tokens = [re.findall(r"[^\W\d_]+|[^\w\s]+", t or "") for t in texts]
    counts = Counter(w for t in tokens for w in t)

    def code(word):
        block = packed.pack(pa.array([word]))
        return packed.word_hashes(block, packed.words(block))[0]

    directions = quality_classifier._directions()
    direction = {w: directions[int(code(w)) % len(directions)].astype(float) for w in counts}
    sums = {w: direction[w].copy() for w, n in counts.items() if n >= quality_classifier.FEWEST}
    for own in tokens:
        beside = np.array([direction[w] for w in own]).reshape(-1, quality_classifier.DIMENSIONS)
        for i, w in enumerate(own):
            if w in sums:
                sums[w] += beside[max(i - 2, 0) : i + 3].sum(axis=0) - beside[i]
    assert len(vectors.known) == len(sums)
    for w, expected in sums.items():
        found = vectors.table[len(directions) + np.searchsorted(vectors.known, code(w))]
        assert np.allclose(found, expected / np.linalg.norm(expected), atol=1e-5)


def test_report_holds_a_quarter_of_the_ids_out(spark, data_root):
    rows = quality_scores(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.predicted == int(r.score >= 0.7)

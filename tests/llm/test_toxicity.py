import random
import zlib

import pytest

from epitally.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity, toxicity_scores

#: Made-up insults, so that the test needs no real ones.
INSULTS = ["grumblefoot", "snotlington", "wurzelhead", "blatherskunk"]


def text(rng, toxic, words=None):
    own = ["".join(rng.choice(["ka", "lo", "mi", "ré", "tan", "us"]) for _ in range(rng.randrange(1, 4))) for _ in range(words or rng.randrange(20, 200))]
    for _ in range(2 if toxic else 0):
        own[rng.randrange(len(own))] = rng.choice(INSULTS)
    return " ".join(own)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").unionAll(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    return fit_toxicity(docs.drop("toxic"), labels)


def test_held_out_accuracy(docs_of, model):
    rng = random.Random(2)
    docs = docs_of([text(rng, i % 2 == 0) for i in range(200)] + [text(rng, True, 20_000)])
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200)) >= 190
    assert scores[200] >= 0.5


def test_misspelt_insult(docs_of, model):
    rng = random.Random(3)
    plain = text(rng, False, 60)
    a, b = score_toxicity(docs_of([plain, f"{plain} wurzelheads blatherskunkk"]).repartition(1).sort("doc_id"), model).collect()
    assert a.score < 0.5 <= b.score


def test_odd_rows(spark, docs_of, model):
    docs = docs_of([None, "", "12 !!", "ka lo mi", "ka lo mi", "you snotlington grumblefoot"]).selectExpr("*", "1 as score", "2 as label")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(docs, model).collect() if r.doc_id < 5)
    kept = remove_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
    none = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert remove_toxic(docs, none).count() == 6 and score_toxicity(docs.limit(0), none).count() == 0


def test_insults_late_in_long_texts_and_repeated_rows_are_learnt(spark, docs_of):
    rng = random.Random(4)
    rows = [(i, text(rng, False, 2_000) + (" wurzelhead" * 8 if i % 2 else ""), i % 2) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [rows[0][:2]] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    a, b = (r.score for r in score_toxicity(docs_of([text(rng, False, 500), text(rng, False, 500) + " wurzelhead" * 8]), model).sort("doc_id").collect())
    assert a < 0.5 <= b


def test_report_holds_a_fifth_of_the_ids_out(spark, data_root):
    rows = toxicity_scores(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.predicted == int(r.score >= 0.5)

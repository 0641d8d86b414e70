"""Importance resampling against a plain computation from its definition."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from epitally.llm import packed
from epitally.llm.importance_resampling import resample, word_runs


def runs_of(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [b" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def made_up_texts():
    rng = random.Random(3)
    parts = ["a", "The", "end", "of", "É", "日本", "x1", "'s", "...", "\0", "\n", "word" * 16, "long" * 90, "A-B"]
    texts = [None, "", " ", "one", "one two"]
    return texts + ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randrange(90))) for _ in range(200)]


def test_runs_have_the_checksums_of_their_text():
    texts = made_up_texts()
    counts, runs = word_runs(packed.pack(pa.array(texts)))
    found = Counter((i, c) for owner, sums in runs for i, c in zip(owner.tolist(), sums.tolist(), strict=True))
    plain = [runs_of(t) for t in texts]
    assert counts.tolist() == [n for n, _ in plain]
    assert found == Counter((i, zlib.crc32(r)) for i, (_, own) in enumerate(plain) for r in own)


def test_equals_plain_computation(docs_of):
    texts, target = made_up_texts(), ["The end of a word", "the end of the end", None, ""]
    found = resample(docs_of(texts).selectExpr("*", "1 as rank", "2 as place", "3 as task").repartition(4), docs_of(target), percent=30).collect()

    buckets = [[zlib.crc32(r) % 10_000 for r in runs_of(t)[1]] for t in texts]
    s = Counter(b for own in buckets for b in own)
    t = Counter(zlib.crc32(r) % 10_000 for text in target for r in runs_of(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, own in enumerate(buckets):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if runs_of(texts[r[0]])[0] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 30 * len(able) // 100], 1):
        row[4] = rank
    assert sorted(map(list, found)) == rows


def test_repeated_rows_missing_ids_and_empty_tables(spark, docs_of):
    text = "word " * 25
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    found = resample(docs, docs_of([]), percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert [(r.n_features, r.weight, r.rank) for r in found if r.doc_id == 2] == [(0, 0, None)]
    assert resample(docs.limit(0), docs_of(["a"])).count() == 0


def test_a_very_long_text(docs_of):
    rows = resample(docs_of(["some words " * 400_000, "a " * 30]), docs_of(["some words"]), percent=50).collect()
    assert {r.doc_id: r.n_features for r in rows} == {0: 3 * 800_000 - 3, 1: 87}

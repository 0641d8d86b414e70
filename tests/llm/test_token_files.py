import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epitally.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_equals_encoding_each_text(spark, docs_of, vocabulary, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rng = random.Random(1)
    parts = ["a", "the", " ", " ", " ", "\n", " ", "'s", "é", "12", "日本", "...", "<|endoftext|>", "\t", "word", "\0"]
    texts = [None, "", " ", "  ", "a   b ", " x"] + ["".join(rng.choice(parts) for _ in range(n)) for n in range(300)]
    texts += [t.replace("<|endoftext|>", "<|end") for t in texts[6:]]
    texts += ["the one with no two blanks in a row, it 's \n plain " * 2000]
    token_files.write_token_files(docs_of(texts).repartition(5), vocabulary, f"{scratch}/tokens")
    rows = sorted(token_files.token_places(spark, f"{scratch}/tokens").collect())
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_and_missing_ids(spark, vocabulary, scratch):
    docs = spark.createDataFrame([(None, "b"), (2, "c d"), (2, "c d"), (1, None)], "doc_id long, text string").selectExpr("*", "1 as shard", "2 as words")
    token_files.write_token_files(docs, vocabulary, f"{scratch}/a")
    rows = token_files.token_places(spark, f"{scratch}/a").sort("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 1), (2, 3, 3), (2, 6, 3)]
    token_files.write_token_files(docs.limit(0), vocabulary, f"{scratch}/b")
    assert token_files.token_places(spark, f"{scratch}/b").count() == 0

import itertools
import os
import random

import pytest

from epitally.llm.sentence_pieces import MODEL, PieceCodec, Pieces, decode_pieces, encode_pieces, read_pieces


def test_highest_score_by_brute_force():
    rng = random.Random(1)
    texts = ["a", "b", "c", " ", " a", "ab", "bc", "abc", "ca", "bca", " ab", "aa"]
    pieces = Pieces(tuple((256 + i, t, -rng.random() * 9) for i, t in enumerate(texts)), tuple(range(256)))
    codec, score, text_of = PieceCodec(pieces), {i: s for i, _, s in pieces.texts}, {i: t for i, t, _ in pieces.texts}

    def best(text):
        if not text:
            return 0.0
        return max(score[i] + best(text[len(t) :]) for i, t in text_of.items() if text.startswith(t))

    for word in map("".join, itertools.product("abc", repeat=5)):
        ids = codec.best(" " + word)
        assert "".join(text_of[i] for i in ids) == " " + word
        assert sum(score[i] for i in ids) == pytest.approx(best(" " + word))


def test_round_trip(spark, docs_of):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    texts = [None, "", " ", "   ", "the end", " the  end ", "▁ is no blank", "<s> <0x41>\0\n\t", "日本語 😀 ñandú́", "word " * 30_000, "word " * 30_000]
    docs = docs_of(texts).selectExpr("*", "1 as ids", "2 as exact")
    encoded = encode_pieces(docs, pieces).cache()
    assert all(r.exact and r.n_tokens == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.limit(0), pieces).count() == 0


def test_ids_equal_the_library_where_scores_are_merges():
    """Texts are made up of real words, word parts, signs and characters outside the vocabulary."""
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    from epitally.llm import packed

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    library, codec, rng = SentencePieceProcessor(model_file=path), PieceCodec(read_pieces(path)), random.Random(7)
    assert codec.pieces.merges
    parts = ["the government of the country", "internationalisation", "ing", "th", "e", "é", "ß", "日本語", "ᚠ", "😀", " ", " ", " ", "  ", "\n", "12", "3.14", "...", "(", "don't", "A", "xX"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)]
    ids, begins = codec.encode(packed.pack(pa.array(texts)))
    for text, a, b in zip(texts, begins[:-1], begins[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text), text

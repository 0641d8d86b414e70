"""SentencePiece encoding and decoding with a vocabulary of scored pieces.

All pieces sit in one Aho-Corasick automaton. A chunk of text runs through it once; at
each character the automaton's output links list every piece that ends there, and each
of them may improve the best way to reach this position (Viterbi). What is best depends on
what the vocabulary's scores are. If they are log-probabilities, the highest total wins. If
they are the order in which pieces were merged (BPE), every prefix has just one encoding:
the piece that ends it must be one that merging would leave standing beside the last piece
of the prefix before it. Characters that no piece holds are spelt in bytes, so decoding gives
back every text exactly.

Texts are taken as they are. A vocabulary that rewrites characters before it encodes, such as
full-width letters, gives other ids for texts that hold them.

Pieces seldom mix letters with other signs, or have blanks behind either. Where a
vocabulary has no such piece, runs of letters and of other signs, each with the blanks
before it, are encoded apart, and each distinct one once. Otherwise a text is one chunk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from epitally.llm import packed
from epitally.llm.chunk_codes import ChunkCodes, flat

MODEL = "piece_bpe_32k.model"
#: Letters or other signs, with the blanks before them; or blanks at the end.
RUNS = re.compile(r" *(?:[^\W\d_²]+|(?:[^\w ]|[\d_²])+)| +")
#: Pairs of pieces of which a task remembers whether merging leaves them apart.
MOST_PAIRS = 1 << 18
#: A byte's score, below that of the worst piece.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """Ids, texts (with plain blanks) and scores of the pieces, and the ids of the 256 bytes."""

    texts: tuple[tuple[int, str, float], ...]
    byte_ids: tuple[int, ...]
    #: A blank is put in front of every text, and taken off again by decoding.
    blank_first: bool = True
    #: Scores tell the order of merges, the highest first, and no probabilities.
    merges: bool = False


def read_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model file that spells unknown characters in bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = {model.id_to_piece(i): i for i in range(count) if model.is_byte(i)}
    scores = {model.get_score(i) for i in plain}
    return Pieces(
        tuple((i, model.id_to_piece(i).replace("▁", " "), model.get_score(i)) for i in plain),
        tuple(names[f"<0x{b:02X}>"] for b in range(256)),
        model.encode("a", out_type=str)[0].startswith("▁"),
        len(scores) > 1 and all(score.is_integer() for score in scores),
    )


#: Length, score and id where a character is spelt in bytes.
_SPELT = (1, 0.0, -1)


class _Apart(dict):
    """Whether merging leaves two pieces apart, by one number for both: small keys, as there are many."""

    def __init__(self, find: Callable[[int], bool]):
        self.find = find

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MOST_PAIRS:
            self.clear()
        self[pair] = found = self.find(pair)
        return found


class PieceCodec:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for i, text, score in pieces.texts:
            self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        self.byte_score = min((s for _, t, s in pieces.texts if t.strip()), default=0.0) - BYTE_PENALTY
        self.apart = all(RUNS.fullmatch(t) for _, t, _ in pieces.texts)
        self.scores = {text: score for _, text, score in pieces.texts}
        self.names = {i: text for i, text, _ in pieces.texts}
        #: A pair's number is that of its right piece, and this many times that of its left one plus 1.
        self.step = 1 + max(self.names, default=0)
        self.stand = _Apart(lambda pair: self._stand(self.names.get(pair // self.step - 1, ""), self.names[pair % self.step]))
        encode = self.merged if pieces.merges else self.best
        self.chunks = ChunkCodes(lambda new: flat([encode(c) for c in new]))
        self.bytes = [b""] * (1 + max([i for i, _, _ in pieces.texts] + list(pieces.byte_ids)))
        for i, text, _ in pieces.texts:
            self.bytes[i] = text.encode()
        for b, i in enumerate(pieces.byte_ids):
            self.bytes[i] = bytes([b])

    def _stand(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces, the best pair first, ends in these two."""
        parts = list(left + right)
        while len(parts) > 1:
            able = [(-self.scores[both], i) for i, both in enumerate(map(str.__add__, parts, parts[1:])) if both in self.scores]
            if not able:
                break
            i = min(able)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [p for p in (left, right) if p]

    def merged(self, chunk: str) -> list[int]:
        """Ids of the pieces that merging leaves."""
        # Length, score and id of the piece that ends each prefix.
        last: list[tuple[int, float, int] | None] = [_SPELT] + [None] * len(chunk)
        reached = 0
        for end, piece in self.automaton.iter(chunk):
            while reached < end:
                reached += 1
                last[reached] = last[reached] or _SPELT
            if last[end + 1] is None and self.stand[(last[end + 1 - piece[0]][2] + 1) * self.step + piece[2]]:
                last[end + 1] = piece
        ids, at = [], len(chunk)
        while at:
            length, _, i = last[at] or _SPELT
            ids += [i] if i >= 0 else [self.pieces.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
            at -= length
        return ids[::-1]

    def best(self, chunk: str) -> list[int]:
        """Ids of the pieces with the highest total score; of equals, the one with the longest last piece."""
        score, back = [0.0] + [None] * len(chunk), [(0, 0)] * (len(chunk) + 1)
        reached = 0

        def spell(upto: int) -> None:
            """Lets single characters reach the positions that no piece has reached."""
            nonlocal reached
            while reached < upto:
                reached += 1
                if score[reached] is None:
                    score[reached] = score[reached - 1] + self.byte_score * len(chunk[reached - 1].encode())
                    back[reached] = (1, -1)

        for last, (length, worth, i) in self.automaton.iter(chunk):
            end = last + 1
            spell(end - 1)
            total = score[end - length] + worth
            if score[end] is None or total > score[end]:
                score[end], back[end] = total, (length, i)
        spell(len(chunk))
        ids, at = [], len(chunk)
        while at:
            length, i = back[at]
            ids += [i] if i >= 0 else [self.pieces.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, texts: packed.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        chunked = []
        for i in range(len(texts)):
            text = texts.text(i)
            if text and self.pieces.blank_first:
                text = " " + text
            chunked.append(RUNS.findall(text) if self.apart else [text] if text else [])
        return self.chunks.texts(chunked)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.pieces.blank_first else text


@lru_cache(1)
def codec_of(pieces: Pieces) -> PieceCodec:
    """The codec of this Python worker; what it has met serves the worker's later tasks too."""
    return PieceCodec(pieces)


def encode_pieces(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``ids``, ``n_tokens``, and ``exact``: whether decoding the ids gave the text back.

    A NULL or empty text has no ids. Repeated rows are encoded one by one.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(pieces)

    def compute(texts: packed.Texts) -> dict[str, object]:
        codec = codec_of(shipped.value)
        ids, begins = codec.encode(texts)
        plain = ids.tolist()
        exact = [codec.decode(plain[a:b]) == texts.text(i) for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True))]
        return {"ids": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids)), "n_tokens": np.diff(begins), "exact": exact}

    fields = [StructField("ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()), StructField("exact", BooleanType())]
    return packed.map_texts(docs, compute, fields, id_col, text_col)


def decode_pieces(encoded: DataFrame, pieces: Pieces, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts of encoded documents; NULL ids give a NULL text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(pieces)
    rows = encoded.select(id_col, ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shipped.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return rows.mapInArrow(run, StructType([rows.schema[0], StructField("text", StringType())]))


def piece_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and proves each encoding by decoding it."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)

"""Token ids of a corpus as compact binary files, in the order of document ids.

Documents are dealt to tasks by ranges of their id, so the files in a row hold the corpus
in order and every document's place is known. Each task writes blocks of at least 65,536 ids:
a row of Parquet with the shard (task), the ids that stand before the block in its shard,
the documents in the block with their lengths, and the ids themselves in Simple-8b words.
A block is decoded on its own, as one array. Spark commits the files, so a lost executor
leaves neither gaps nor repeats.

Every document ends with an end id. Where a text spells out an added token of the
vocabulary, such as ``<|endoftext|>``, it gets that token's id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from epitally.llm import packed, simple8b
from epitally.llm.chunk_codes import ChunkCodes, flat
from epitally.workspace import fresh_dir

BLOCK_IDS = 1 << 16
#: Bytes of text encoded at once; the more there are, the more often their words repeat.
TEXT_BYTES = 4 << 20
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"


#: How byte-level BPE vocabularies split a text before they look for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _alphabet() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids by a byte-level BPE vocabulary of the tokenizers library, given as its JSON text.

    The vocabulary splits a text into pieces before it looks for tokens, and puts one blank
    in front of the word behind it. So a text without two blanks in a row is taken apart at
    its blanks first, which is fast; its parts, and other texts as a whole, are split by the
    vocabulary's expression. Line ends between other signs are parts of their own, or else each
    pair of words around one would be new. Parts and pieces met before are not encoded again.
    The few texts that contain an added token are left to the library as a whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = _alphabet()
        self.split = regex.compile(SPLIT).findall
        self.pieces = ChunkCodes(self._pieces)
        self.parts = ChunkCodes(self._parts)

    def _pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize, blank = self.model.tokenize, self.alphabet[32]
        # Of the characters in ASCII that pieces of letters have, only the blank is written otherwise.
        spelt = (blank + p[1:] if p.isascii() and p[1:].isalpha() and p[0] == " " else p.encode().decode("latin-1").translate(self.alphabet) for p in new)
        return flat([[t.id for t in tokenize(p)] for p in spelt])

    def _parts(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A part begins with the blank that was cut off, unless it is marked by a zero character."""
        # A blank and letters are one piece; most new parts are just that.
        return self.pieces.texts([[" " + p] if p.isascii() and p.isalpha() else self.split(p[1:] if p[:1] == "\0" else " " + p) for p in new])

    def texts(self, texts: packed.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        plain: list[str | None] = []
        own: dict[int, Sequence[int]] = {}
        cut: dict[int, list[str]] = {}
        for i in range(len(texts)):
            text = texts.text(i)
            if any(token in text for token in self.added):
                own[i] = self.tokenizer.encode(text, add_special_tokens=False).ids
                text = None
            elif "  " in text or "\0" in text:
                cut[i] = ["\0" + p for p in self.split(text)]
                text = None
            else:
                lines = text.split("\n")
                if all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
                    text = " \0\n \0".join(lines)
                text = "\0" + text
            plain.append(text)
        ids, begins = self.parts.spaced(plain)
        if cut:
            found, at = self.parts.texts(list(cut.values()))
            own |= zip(cut, np.split(found, at[1:-1]), strict=True)
        if own:
            order = sorted(own)
            sizes = np.zeros(len(begins), np.int64)
            sizes[[i + 1 for i in order]] = [len(own[i]) for i in order]
            ids = np.insert(ids, np.repeat(begins[:-1], sizes[1:]), np.concatenate([own[i] for i in order]).astype(np.int32))
            begins = begins + np.cumsum(sizes)
        return ids, begins


@lru_cache(1)
def encoder_of(vocabulary: str) -> ByteLevelEncoder:
    """The encoder of this Python worker; what it has met serves the worker's later tasks too."""
    return ByteLevelEncoder(vocabulary)


_BLOCK = [
    StructField("shard", IntegerType()),
    StructField("before", LongType()),
    StructField("lengths", ArrayType(LongType())),
    StructField("words", BinaryType()),
]


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text and writes the ids under ``path``, a new folder, by ascending id.

    ``vocabulary`` is the JSON text of the tokenizer. A NULL or empty text is its end id
    only; documents with a NULL id come first; repeated ids follow one another.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Ranges are drawn from a sample of the ids, so a text that holds most of the data costs no more than itself.
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    id_type = packed.to_arrow_type(rows.schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = encoder_of(shipped.value), 0
        shard = TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal before
            names, lengths, ids = (list(x) for x in zip(*held, strict=True))
            held.clear()
            flat, sizes = np.concatenate(ids), np.concatenate(lengths)
            names = pa.chunked_array(names, id_type).combine_chunks()
            row = [
                pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                pa.array([shard], pa.int32()),
                pa.array([before]),
                pa.array([sizes]),
                pa.array([simple8b.encode(flat).astype("<u8").tobytes()], pa.binary()),
            ]
            before += len(flat)
            return pa.RecordBatch.from_arrays(row, ["doc_ids", *(f.name for f in _BLOCK)])

        size = 0
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(1), TEXT_BYTES):
                ids, begins = encoder.texts(texts)
                ids = np.insert(ids, begins[1:], end_id)
                held.append((batch.column(0).slice(lo, hi - lo), np.diff(begins) + 1, ids))
                size += len(ids)
                if size >= BLOCK_IDS:
                    size = 0
                    yield block()
        if held:
            yield block()

    schema = StructType([StructField("doc_ids", ArrayType(rows.schema[0].dataType)), *_BLOCK])
    rows.mapInArrow(run, schema).write.parquet(path)


def token_places(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: per document where its ids start in the corpus, their number and CRC-32.

    The checksum is of the ids as little-endian unsigned 32-bit numbers, end id included.
    """
    blocks = spark.read.parquet(path)
    total = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x))
    # One row for each shard: few, whatever the size of the corpus.
    shards = blocks.groupBy("shard").agg(total.alias("ids"))
    shards = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, shard, before, lengths, words = (batch.column(i)[row] for i in range(5))
                ids = simple8b.decode(np.frombuffer(words.as_py(), "<u8")).astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                columns = [names.values, pa.array([shard.as_py()] * len(sizes), pa.int32()), pa.array(before.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["doc_ids"].dataType.elementType
    fields = [StructField("shard", IntegerType()), *(StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32"))]
    found = blocks.select("doc_ids", "shard", "before", "lengths", "words").mapInArrow(run, StructType([StructField("doc_id", kind), *fields]))
    found = found.join(F.broadcast(shards), "shard")
    return found.select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all documents to a new folder and reads them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    out = fresh_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, out)
    return token_places(spark, out)

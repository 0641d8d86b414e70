"""Draws the documents that read most like a target corpus, by importance resampling.

A text's features are its runs of one to three words, hashed into buckets. Counted over all
documents and over all target texts, each bucket has a gain: how much likelier the target is
to use it. A document's weight sums the gains of its features; random noise of the Gumbel
distribution on top turns "the highest scores" into a draw in proportion to the weights.

Texts are handled in blocks: joined with a sentinel between them, so that one pass of a
regular expression finds the words of all. Runs that would cross from one text into the
next are masked by the texts' offsets before buckets are counted. The CRC-32 of a run of
words follows from those of its words, so no run is ever built as a string.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from epitally.llm import packed
from epitally.workspace import shared_root

BUCKETS = 10_000
#: Words of the longest run.
MOST_WORDS = 3
#: Share of the documents of at least ``LEAST_WORDS`` words that is drawn, in percent.
PERCENT = 5
LEAST_WORDS = 20
SEED = 42

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Stands between texts and belongs to no word.
SENTINEL = 0
#: Longer words are rare; runs that go on with one are hashed byte by byte.
LONG_WORD = 63
#: Matches turned to arrays at a time.
MATCHES = 1 << 16


@lru_cache(1)
def _shifts() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a CRC-32 becomes by ``n`` more bytes."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    now = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8))
    out = [now]
    for _ in range(LONG_WORD + 1):
        now = (now >> np.uint32(8)) ^ one[now & np.uint32(255)]
        out.append(now)
    return np.stack(out)


def _shifted(sums: np.ndarray, n: np.ndarray) -> np.ndarray:
    table, byte = _shifts(), np.uint32(255)
    out = table[n, 0, sums & byte]
    for k in range(1, 4):
        out ^= table[n, k, (sums >> np.uint32(8 * k)) & byte]
    return out


def word_runs(texts: packed.Texts, most_words: int = MOST_WORDS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text; and for runs of 1, 2, ... words the text and the CRC-32 of each run."""
    begins = texts.offsets + np.arange(len(texts) + 1)
    joined = np.insert(packed.LOWER[texts.data], texts.offsets[1:], SENTINEL).tobytes()
    matches, starts, ends, sums = WORD.finditer(joined), [], [], []
    while some := list(islice(matches, MATCHES)):
        starts.append(np.fromiter(map(re.Match.start, some), np.int64, len(some)))
        ends.append(np.fromiter(map(re.Match.end, some), np.int64, len(some)))
        sums.append(np.fromiter(map(zlib.crc32, map(re.Match.group, some)), np.uint32, len(some)))
    start, end, word = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int64), (ends, np.int64), (sums, np.uint32)))
    owner = np.searchsorted(begins, start, "right") - 1
    counts = np.bincount(owner, minlength=len(texts))

    # A blank and the word: what a run goes on with.
    length = end - start
    short = length <= LONG_WORD
    added = np.minimum(length, LONG_WORD)
    blank = _shifted(np.full(len(word), zlib.crc32(b" "), np.uint32), added) ^ word
    runs, run = [(owner, word)], word
    for size in range(2, most_words + 1):
        run = _shifted(run[:-1], added[size - 1 :] + 1) ^ blank[size - 1 :]
        for i in np.flatnonzero(~_all_short(short, size)[: len(run)]).tolist():
            run[i] = zlib.crc32(b" ".join(joined[start[j] : end[j]] for j in range(i, i + size)))
        inside = owner[: len(run)] == owner[size - 1 :]
        runs.append((owner[: len(run)][inside], run[inside]))
    return counts, runs


def _all_short(short: np.ndarray, size: int) -> np.ndarray:
    """Whether the words that a run of ``size`` words goes on with are all short."""
    out = short[1:].copy()
    for k in range(2, size):
        out[: max(0, len(short) - k)] &= short[k:]
    return out


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task sums up its own texts, so what is shuffled and returned is bounded by the buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, texts in packed.blocks(batch.column(0)):
                for _, sums in word_runs(texts)[1]:
                    total += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "features"])

    found = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(run, "bucket int, features long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier the target uses it, rounded down."""
    smooth = len(everywhere)
    all_s, all_t = float(everywhere.sum() + smooth), float(target.sum() + smooth)
    ratios = [(t + 1.0) * all_s / ((s + 1.0) * all_t) for s, t in zip(everywhere.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def feature_weights(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    shipped = docs.sparkSession.sparkContext.broadcast(gain)

    def compute(texts: packed.Texts) -> dict[str, object]:
        gain, n = shipped.value, len(texts)
        words, runs = word_runs(texts)
        features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for owner, sums in runs:
            first = np.searchsorted(owner, np.arange(n + 1))
            features += np.diff(first)
            weight += packed.totals(gain[sums % np.uint32(len(gain))], first)
        return {"n_words": words, "n_features": features, "weight": weight}

    fields = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return packed.map_texts(docs, compute, fields, id_col, text_col)


def noise(id_col: str, seed: int = SEED) -> F.Column:
    """A thousand times a Gumbel number that depends on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``n_features, weight, score, rank``; those drawn have a rank from 1.

    Of the documents of at least ``least_words`` words, ``percent`` in a hundred (rounded
    down) are drawn by the highest score; equal scores go to the smaller id. A NULL or empty
    text has no features and weight 0. Repeated rows are ranked one after another; a NULL id
    comes before others. Without target texts all weights come from the documents alone.
    """
    shared_root(docs.sparkSession)
    gain = gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets, text_col))
    # Ranges are drawn from a sample of the scores, which would otherwise go through all texts once more.
    scored = feature_weights(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + noise(id_col, seed)).checkpoint()
    # Ranges of the order go to tasks of their own. A row's id then tells its task and its place there,
    # so ranks need only the sizes of the ranges. The scan's row ids keep repeated rows apart.
    order = [F.col("n_words") < least_words, F.desc("score"), F.col(id_col), F.col("row")]
    rows = scored.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).drop("row").checkpoint()
    task = F.shiftright("place", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("able")).sort("task").collect()
    before = np.concatenate(([0], np.cumsum([r["rows"] for r in sizes], dtype=np.int64)))
    drawn = percent * sum(r["able"] for r in sizes) // 100
    starts = docs.sparkSession.createDataFrame([(r["task"], int(b)) for r, b in zip(sizes, before, strict=False)], "task long, before long")
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = rows.withColumn("task", task).join(F.broadcast(starts), "task")
    return ranked.select(id_col, "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))


def resampling_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to train on for texts like the benchmark's."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

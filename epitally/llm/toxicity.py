"""Toxicity classifier on subword embeddings.

A word is seen as the bag of its character n-grams (three to six bytes, with the blanks
around it), each with an embedding. The embeddings of a passage of eight words are
averaged and a linear softmax on the average tells abuse from ordinary text. Embeddings
and softmax are trained together. A misspelt insult shares most n-grams with the proper
spelling, so it is recognised although training never saw it.

A few insults are enough to make a long text toxic, so a text is as bad as its worst
passage; one more logistic step turns the worst passage's logit into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from epitally.llm import packed
from epitally.llm.labelled import found_in, gather, labelled_sample, remainder
from epitally.workspace import shared_root

SIZES = (3, 4, 5, 6)
PASSAGE_WORDS = 8
BUCKET_BITS = 17
DIMENSIONS = 8
#: Clean and toxic texts that training reads, at most; it reads them whole.
SAMPLE = (6_000, 2_000)
#: Passages that training holds at once, and bytes of text that the driver fetches at once.
PORTION = 1 << 16
FETCH_BYTES = 1 << 23

_LETTERS = packed.byte_class(r"^\x00-\x40\x5B-\x60\x7B-\x7F")
_FOLDED = np.where(_LETTERS, packed.LOWER, 32).astype(np.uint8)


def passages(texts: packed.Texts) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """First passage of every text, and per n-gram size the passages and buckets of its n-grams.

    Every text has at least one passage, so that texts without letters have a score too.
    """
    letters = np.insert(_FOLDED[texts.data], texts.offsets, 32)
    inside = letters != 32
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    first_word = np.searchsorted(begins, texts.offsets + np.arange(len(texts) + 1))
    n_passages = np.maximum(-(-np.diff(first_word) // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(n_passages)))
    text = np.repeat(np.arange(len(texts)), np.diff(first_word))
    of_word = first[text] + (np.arange(len(text)) - first_word[text]) // PASSAGE_WORDS
    word = np.cumsum(np.bincount(begins, minlength=len(letters))) - 1  # the last word begun
    sums = np.concatenate(([0], np.cumsum(inside)))
    code, grams = letters.astype(np.uint64), []
    for n in range(2, max(SIZES) + 1):
        code = (code[:-1] << np.uint64(8)) | letters[n - 1 :]
        if n in SIZES:
            # No blank but at the ends, and a letter between them.
            whole = np.flatnonzero(sums[n - 1 : len(letters)] - sums[1 : len(letters) - n + 2] == n - 2)
            bucket = ((code[whole] * np.uint64(2 * n + 1) * packed.MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            grams.append((of_word[word[whole + 1]], bucket))
    return first, of_word, grams


@dataclass
class ToxicityModel:
    """``weight`` is each n-gram's embedding seen through the softmax: its share of a passage's logit."""

    weight: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def worst(self, texts: packed.Texts) -> np.ndarray:
        """The highest logit among each text's passages."""
        first, _, grams = passages(texts)
        total, count = np.zeros(first[-1]), np.zeros(first[-1])
        for passage, bucket in grams:
            total += np.bincount(passage, self.weight[bucket], first[-1])
            count += np.bincount(passage, minlength=first[-1])
        return np.maximum.reduceat(total / np.maximum(count, 1) + self.bias, first[:-1])

    def score(self, texts: packed.Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.offset, -30, 30)))


def train(portions: Iterable[tuple[np.ndarray, np.ndarray]], rounds: int = 3, batch: int = 2048, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Trains embeddings and softmax together, by steps scaled for each parameter.

    A portion holds passages and their labels, each that of its text. Portions are random
    mixtures of all passages; each is gone through ``rounds`` times and then let go, so
    memory does not depend on the length of the texts.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    vectors = rng.normal(0, 0.1, (DIMENSIONS, size)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(p, 1e-6) for p in (vectors, softmax, bias)]
    for texts, labels in portions:
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(rounds)])
        for some in np.array_split(order, max(1, len(order) // batch)):
            first, _, grams = passages(packed.pack(pa.array(texts[some], pa.string())))
            own = np.searchsorted(first, np.concatenate([p for p, _ in grams]), "right") - 1
            ids = np.concatenate([b for _, b in grams])
            share = (1 / np.maximum(np.bincount(own, minlength=len(some)), 1)).astype(np.float32)
            mean = np.stack([np.bincount(own, v[ids], len(some)) for v in vectors], 1).astype(np.float32) * share[:, None]
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(some)), labels[some]] -= 1
            back = (softmax @ p.T) * share
            slopes = [np.stack([np.bincount(ids, b[own], size) for b in back]).astype(np.float32), mean.T @ p / len(some), p.mean(axis=0)]
            for value, past, slope, step in zip((vectors, softmax, bias), seen, slopes, (rate, rate / 5, rate / 5), strict=True):
                past += slope * slope
                value -= step * slope / np.sqrt(past)
    return ToxicityModel(((softmax[:, 1] - softmax[:, 0]) @ vectors).astype(np.float64), float(bias[1] - bias[0]))


def _calibrated(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fits slope and offset of the last step by Newton's method."""
    if len(np.unique(labels)) < 2:
        return model
    x = np.stack([worst, np.ones_like(worst)], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * w)
    return ToxicityModel(model.weight, model.bias, float(max(w[0], 0)), float(w[1]))


def _portions(rows: DataFrame, text_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All passages of the texts in random order, ``PORTION`` at a time, with their labels."""
    found = found_in(rows, lambda texts: packed.passages(texts, _LETTERS, PASSAGE_WORDS), ArrayType(StringType()))
    single = found.select("doc_id", "label", F.posexplode("found").alias("place", "passage")).withColumn("mix", F.xxhash64("doc_id", "place"))
    mixed = single.repartition(1 + text_bytes // FETCH_BYTES, "mix").sortWithinPartitions("mix", "doc_id", "place")
    rest = mixed.select("passage", "label").toLocalIterator()
    while some := list(islice(rest, PORTION)):
        texts, labels = zip(*some, strict=True)
        yield np.array(texts, object), np.array(labels)


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample: tuple[int, int] = SAMPLE) -> ToxicityModel:
    """Trains on a bounded sample of the labelled texts that ``allowed`` admits.

    Embeddings and softmax learn from every passage of three quarters of the texts; the
    last step is fitted on the other quarter. Without labels of both classes every text
    scores 0. Repeated rows of an id count once.
    """
    shared_root(docs.sparkSession)
    rows = labelled_sample(docs, labels, "toxic", sample, allowed).withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4))).checkpoint()
    learnt = rows.where("fold > 0")
    low, high, text_bytes = learnt.agg(F.min("label"), F.max("label"), F.sum(F.octet_length("text"))).first()
    if low == high:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, -30.0)
    model = train(_portions(learnt, text_bytes))
    found = gather(rows.where("fold = 0"), model.worst, DoubleType())
    return _calibrated(model, found["found"].to_numpy(), found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document a ``score`` from 0 to 1. NULL and empty texts get that of a text without words."""
    return packed.map_texts(docs, lambda texts: {"score": model.score(texts)}, [StructField("score", DoubleType())], id_col, text_col)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(place)):
                yield batch.slice(lo, hi - lo).filter(pa.array(model.score(texts) < least))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a fifth of the ids is held out of training, to measure the classifier."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = remainder("doc_id", 5) == 0
    scores = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

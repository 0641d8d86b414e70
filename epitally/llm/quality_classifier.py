"""Quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed random direction, drawn from its hash. The
vector of a frequent word is the sum of its neighbours' directions, so words used alike
point alike; a rare word keeps its own direction. A text is the average of its words'
vectors, with the length of that average, which tells varied texts from monotonous
ones. A network of two layers turns it into a probability, whose confidence is then
corrected by a temperature fitted on texts that training did not see.

Runs of letters and runs of other signs count as words of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from epitally.llm import packed
from epitally.llm.labelled import gather, labelled_sample, remainder

DIMENSIONS = 32
#: Random directions; a word takes one by its hash.
DIRECTIONS = 1 << 14
#: Words on either side whose directions make up a word's vector.
REACH = 2
#: Frequent words with a vector learnt from their neighbours, at most, and their fewest occurrences.
VOCABULARY = 20_000
FEWEST = 5
#: Texts labelled 0 and 1 that the network learns from, at most. Word vectors come from all texts.
SAMPLE = (3_000, 5_000)
LEAST_SCORE = 0.7

_LETTERS = packed.byte_class(r"^\x00-\x40\x5B-\x60\x7B-\x7F")
_KINDS = np.where(_LETTERS, 1, np.where(packed.NON_BLANK, 2, 0)).astype(np.uint8)


def _directions() -> np.ndarray:
    """Random vectors of length 1 with four entries other than 0."""
    rng = np.random.default_rng(11)
    out = np.zeros((DIRECTIONS, DIMENSIONS), np.float32)
    for row in out:
        row[rng.choice(DIMENSIONS, 4, replace=False)] = rng.choice([-0.5, 0.5], 4)
    return out


@dataclass
class WordVectors:
    """Vectors of the frequent words, sorted by hash, above the random directions of all others."""

    known: np.ndarray
    table: np.ndarray

    def pooled(self, texts: packed.Texts) -> np.ndarray:
        """Average word vector of every text, with its length and the logarithm of the number of words."""
        spans = packed.words(texts, _KINDS)
        row = self._rows(packed.word_hashes(texts, spans))
        n = spans.counts()
        sums = np.zeros((len(texts), DIMENSIONS))
        some = np.flatnonzero(n)
        if len(some):
            sums[some] = np.add.reduceat(self.table[row], spans.first[some], axis=0)
        mean = sums / np.maximum(n, 1)[:, None]
        return np.column_stack([mean, np.sqrt((mean**2).sum(axis=1)), np.log1p(n)])

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        row = (hashes & np.uint64(DIRECTIONS - 1)).astype(np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            row = np.where(self.known[at] == hashes, DIRECTIONS + at, row)
        return row


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in packed.blocks(batch.column(0)):
            word, n = np.unique(packed.word_hashes(texts, packed.words(texts, _KINDS)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def neighbour_sums(texts: packed.Texts, vectors: WordVectors, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For every frequent word the sum of its neighbours' directions, in units of one half.

    ``places`` and ``signs`` hold the entries of each direction that are not 0.
    """
    spans = packed.words(texts, _KINDS)
    hashes, owners = packed.word_hashes(texts, spans), spans.owners()
    word, row = vectors._rows(hashes) - DIRECTIONS, (hashes & np.uint64(DIRECTIONS - 1)).astype(np.int64)
    sums = np.zeros(len(vectors.known) * DIMENSIONS)
    for step in range(1, REACH + 1):
        for a, b in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
            pair = (owners[a] == owners[b]) & (word[a] >= 0)
            beside, neighbour = word[a][pair], row[b][pair]
            sums += np.bincount((beside[:, None] * DIMENSIONS + places[neighbour]).ravel(), signs[neighbour].ravel(), len(sums))
    return sums.reshape(-1, DIMENSIONS).astype(np.int64)


def fit_word_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Vectors of the frequent words of all texts, from two passes over them.

    The first counts words, the second sums the directions of the neighbours of the
    ``VOCABULARY`` most frequent ones, first within each task. Sums are whole numbers, so
    they do not depend on the order of the rows.
    """
    texts = docs.select(docs[text_col].cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)
    often = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()["word"].to_numpy()
    directions = _directions()
    vectors = WordVectors(np.sort(often.astype(np.int64).view(np.uint64)), directions)
    places = np.nonzero(directions)[1].reshape(DIRECTIONS, -1)
    signs = np.sign(np.take_along_axis(directions, places, axis=1))
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(vectors.known), DIMENSIONS), np.int64)
        for batch in batches:
            for _, _, block in packed.blocks(batch.column(0)):
                sums += neighbour_sums(block, vectors, places, signs)
        some = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in sums[some].T)], ["word", *names])

    parts = texts.mapInArrow(run, ", ".join(f"{name} long" for name in ["word", *names]))
    total = parts.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    table = directions[(vectors.known & np.uint64(DIRECTIONS - 1)).astype(np.int64)].astype(np.float64)
    table[total["word"].to_numpy()] += np.column_stack([total[name].to_numpy() for name in names]) / 2
    table /= np.maximum(np.sqrt((table**2).sum(axis=1, keepdims=True)), 1e-9)
    return WordVectors(vectors.known, np.concatenate([directions, table.astype(np.float32)]))


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one logit, divided by the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.02, decay: float = 1e-4, seed: int = 3) -> Network:
    """Trains both layers with Adam on all rows at once, each class weighing the same."""
    rng = np.random.default_rng(seed)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    z = (x - net.centre) / net.scale
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for t in range(1, steps + 1):
        w1, b1, w2, b2 = net.weights
        h = np.tanh(z @ w1 + b1)
        back = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -30, 30))) - y) * weight
        inner = np.outer(back, w2) * (1 - h * h)
        slopes = [z.T @ inner + decay * w1, inner.sum(axis=0), h.T @ back + decay * w2, np.array([back.sum()])]
        for w, m, v, g in zip(net.weights, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return net


def best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature, from 0.25 to 16, under which the labels are likeliest."""
    options = np.geomspace(0.25, 16, 61)
    loss = [np.logaddexp(0, np.where(y == 1, -1, 1) * logits / t).mean() for t in options]
    return float(options[int(np.argmin(loss))])


@dataclass
class QualityModel:
    vectors: WordVectors
    network: Network | None

    def score(self, texts: packed.Texts) -> np.ndarray:
        return np.full(len(texts), 0.5) if self.network is None else self.network.score(self.vectors.pooled(texts))


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample: tuple[int, int] = SAMPLE) -> QualityModel:
    """Word vectors from all texts, and a network trained on a bounded sample of the labelled ones.

    Only texts that ``allowed`` admits show the network their labels. A quarter of the
    sample is kept for the temperature. Without labels of both classes every text scores
    one half. Repeated rows of an id count once in the sample.
    """
    vectors = fit_word_vectors(docs)
    rows = labelled_sample(docs, labels, "quality", sample, allowed)
    found = gather(rows, lambda texts: list(vectors.pooled(texts).astype(np.float32)), ArrayType(FloatType()))
    x, y = np.array(found["found"].to_pylist()).reshape(-1, DIMENSIONS + 2), found["label"].to_numpy().astype(float)
    kept = np.random.default_rng(5).permutation(len(y)) % 4 == 0
    if len(np.unique(y[~kept])) < 2:
        return QualityModel(vectors, None)
    network = fit_network(x[~kept], y[~kept])
    network.temperature = best_temperature(network.logits(x[kept]), y[kept])
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document a ``score`` from 0 to 1, higher for better texts. A NULL text counts as empty."""
    return packed.map_texts(docs, lambda texts: {"score": model.score(texts)}, [StructField("score", DoubleType())], id_col, text_col)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a quarter of the ids is held out of training, to measure the classifier."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = remainder("doc_id", 4) == 2
    scores = score_quality(docs, fit_quality(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))

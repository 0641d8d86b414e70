"""Benchmark decontamination by multi-pattern search.

Training text that repeats the items of a test set spoils the test. Every run of
13 consecutive words of an item (the whole item, if it is shorter) is a pattern,
and every occurrence of a pattern in a document is found by Wu-Manber search over
words: a table keyed by the last two words of the current window says how far the
window may jump because no pattern holds those two words any nearer; where the
jump is 0, the bucket of patterns ending in these words is compared word by word.
All documents of a batch are searched in step, one numpy operation per jump.

The patterns travel to the tasks. Benchmarks are usually small, but nothing relies
on it: items are taken in portions of a bounded size, and each portion adds its
findings to those of the portions before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from epitally.llm import packed
from epitally.workspace import shared_root

WINDOW_WORDS = 13
#: Items travel to the tasks in portions of about this many characters.
PORTION_CHARS = 8_000_000
#: Window ends searched by one lane; lanes of all documents advance together.
LANE = 512
#: Pairs of position and pattern compared at once.
PAIRS = 1 << 16

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def item_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin."""
    block = packed.pack(pa.array(list(texts), pa.large_string()))
    spans = packed.words(block, packed.ALPHANUMERIC)
    return packed.word_hashes(block, spans, lower=True), spans.first


class PatternSearch:
    """Finds patterns of one length, given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray):
        self.size = patterns.shape[1]
        self.span = min(2, self.size)
        self.bits = np.uint64(64 - min(22, max(12, 3 + int(patterns.size).bit_length())))
        #: How far a window may move on when it ends in a pair of words that no pattern holds.
        self.far = self.size - self.span + 1
        self.shift = np.full(1 << int(64 - self.bits), self.far, np.int32)
        for last in range(self.span - 1, self.size):
            keys = self._keys(patterns[:, last], patterns[:, last - 1] if self.span == 2 else None)
            np.minimum.at(self.shift, keys, self.size - 1 - last)
        keys = self._keys(patterns[:, -1], patterns[:, -2] if self.span == 2 else None)
        self.order = np.lexsort((patterns[:, 0], keys))
        self.patterns = patterns[self.order]
        self.bucket = np.searchsorted(keys[self.order], np.arange(len(self.shift) + 1)).astype(np.int64)

    def _keys(self, last: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        joint = last * _A if before is None else (last * _A) ^ (before * _B)
        return ((joint * _A) >> self.bits).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and pattern number of every occurrence inside one text."""
        begin, end = first[:-1] + self.size - 1, first[1:]
        lanes = np.maximum(0, -(-(end - begin) // LANE))
        text = np.repeat(np.arange(len(lanes)), lanes)
        at = begin[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, end[text])
        places, buckets = [], []
        while len(at):
            keys = self._keys(words[at], words[at - 1] if self.span == 2 else None)
            jump = self.shift[keys]
            here = jump == 0
            places.append(at[here])
            buckets.append(keys[here])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._compare(words, np.concatenate(places), np.concatenate(buckets))

    def _compare(self, words: np.ndarray, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.bucket[keys + 1] - self.bucket[keys]
        upto = np.cumsum(sizes)
        found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lo in range(0, int(upto[-1]) if len(upto) else 0, PAIRS):
            pair = np.arange(lo, min(lo + PAIRS, int(upto[-1])))
            which = np.searchsorted(upto, pair, "right")
            pattern = self.bucket[keys[which]] + pair - (upto[which] - sizes[which])
            place = at[which]
            for k in range(self.size):
                same = words[place - self.size + 1 + k] == self.patterns[pattern, k]
                place, pattern = place[same], pattern[same]
            found_at.append(place)
            found.append(self.order[pattern])
        return np.concatenate(found_at), np.concatenate(found)


class Benchmark:
    """The patterns of some items, and which items hold each."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        words, first = item_words(text for _, text in items)
        owners: dict[bytes, set[str]] = defaultdict(set)
        for i, (name, _) in enumerate(items):
            own = words[first[i] : first[i + 1]]
            for s in range(max(len(own) - window, 0) + 1 if len(own) else 0):
                owners[own[s : s + window].tobytes()].add(str(name))
        self.searches: list[tuple[PatternSearch, list[list[str]]]] = []
        for size in sorted({len(k) for k in owners}):
            keys = [k for k in owners if len(k) == size]
            table = np.frombuffer(b"".join(keys), np.uint64).reshape(len(keys), size // 8)
            self.searches.append((PatternSearch(table), [sorted(owners[k]) for k in keys]))

    def scan(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in an occurrence, and the items found in each text."""
        edges, items = np.zeros(len(words) + 1, np.int64), [set() for _ in range(len(first) - 1)]
        for search, owners in self.searches:
            last, pattern = search.find(words, first)
            np.add.at(edges, last - search.size + 1, 1)
            np.add.at(edges, last + 1, -1)
            text = np.searchsorted(first, last, "right") - 1
            for t, p in set(zip(text.tolist(), pattern.tolist(), strict=True)):
                items[t].update(owners[p])
        return np.cumsum(edges[:-1]) > 0, items


def portions(benchmark: DataFrame, id_col: str, text_col: str, chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items with text, a bounded portion at a time; one empty portion if there are none."""
    held, size, more = [], 0, True
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col)).where(F.col(text_col).isNotNull())
    for name, text in rows.toLocalIterator():
        held.append((name, text))
        size += len(text)
        more = False
        if size >= chars:
            yield held
            held, size = [], 0
    if held or more:
        yield held


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    portion_chars: int = PORTION_CHARS,
) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the words inside an occurrence as runs: first word, word after the
    last, and so on. ``items`` lists the distinct items found. Words are compared with
    A-Z lower-cased. A NULL or empty text has no words and no hits; items without words
    and an empty benchmark match nothing; repeated rows are judged one by one. Items without an
    id count like others and appear as one item with an empty name.

    A benchmark of several portions is searched for one portion at a time, and each result is
    stored before the next, so a task never holds more than one portion's tables.
    """
    shared_root(docs.sparkSession)
    out = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<bigint>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = StructType([StructField(f.name, f.dataType) for f in out.schema])
    place = docs.columns.index(text_col)
    for turn, items in enumerate(portions(benchmark, item_col, item_text_col, portion_chars)):
        out = out.checkpoint() if turn else out
        patterns = docs.sparkSession.sparkContext.broadcast(Benchmark(items, window))
        out = out.mapInArrow(_searcher(patterns, place), schema)
    return out


def _searcher(patterns, place: int):
    def search(texts: packed.Texts, old_hits: pa.Array, old_items: pa.Array) -> list[pa.Array]:
        spans = packed.words(texts, packed.ALPHANUMERIC)
        hit, items = patterns.value.scan(packed.word_hashes(texts, spans, lower=True), spans.first)
        found = packed.totals(hit, spans.first) > 0
        runs: list[list[int]] = [[] for _ in range(len(texts))]
        for i, (before, names) in enumerate(zip(old_hits.to_pylist(), old_items.to_pylist(), strict=True)):
            if found[i] or before:
                own = np.zeros(spans.first[i + 1] - spans.first[i] + 2, np.int8)
                own[1:-1] = hit[spans.first[i] : spans.first[i + 1]]
                for a, b in zip(before[::2], before[1::2], strict=True):
                    own[a + 1 : b + 1] = 1
                runs[i] = np.flatnonzero(np.diff(own)).tolist()
                items[i].update(names)
        return [pa.array(spans.counts()), pa.array(runs, old_hits.type), pa.array([sorted(x) for x in items], old_items.type)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(0).field(place)):
                part = batch.slice(lo, hi - lo)
                found = search(texts, part.column(2), part.column(3))
                yield pa.RecordBatch.from_arrays([part.column(0), *found], list(part.schema.names))

    return run


def with_verdict(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in twenty lies in an occurrence."""
    lengths = F.expr("aggregate(sequence(1, size(hits), 2), 0L, (s, i) -> s + element_at(hits, i + 1) - element_at(hits, i))")
    found = found.withColumn("n_hit", F.when(F.size("hits") > 0, lengths).otherwise(F.lit(0).cast("long")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return with_verdict(find_contamination(docs, benchmark, **options)).where("not contaminated").select("row.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found.

    ``items_sha256`` digests the found item ids, sorted as text and joined by commas.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = with_verdict(find_contamination(docs, benchmark))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )

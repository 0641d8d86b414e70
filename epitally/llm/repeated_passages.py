"""Removal of long passages that occur more than once in a corpus.

Every string of 200 bytes that also starts anywhere else, in the same text or another,
is removed wherever it stands. Such strings are found with suffix arrays: in a sorted list
of all suffixes, a string and its repeat are neighbours that share 200 bytes.

One array of a whole corpus fits no machine, so the strings are first dealt to groups that
can be sorted apart. A string's key is the smallest hash among its parts of 48 bytes. Equal
strings have equal keys, and neighbouring strings mostly have the same, so a text falls
into *cells*: some 75 consecutive strings with one key. Then:

1. Cells whose key occurs once hold no repeat. They are most of a corpus.
2. Cells of one key with the same bytes are kept once and counted.
3. The different cells of a key are sorted in one suffix array, and neighbours that agree
   on 200 bytes are repeats. Keys are put together to arrays of about a megabyte.
4. A key with very many different cells (what surrounds a line that stands everywhere)
   is dealt again: each of its strings gets its own digest as key.

Only cells of repeated keys and the texts they come from are moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import packed
from epitally.llm.suffix_array import repeated_starts
from epitally.workspace import fresh_dir, shared_root

LENGTH = 200
PART = 48
#: Bytes of the different cells of one key that are sorted in one task; larger keys are dealt again.
MOST_SORTED = 4_000_000
ARRAY_BYTES = 1 << 20

_LOW = np.uint64((1 << 24) - 1)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in every run of ``width`` positions."""
    n = len(hashes)
    places = np.arange(n, dtype=np.uint64)
    joint = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    joint[:n] = (hashes & ~_LOW) | (places & _LOW)
    rows = joint.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    found = np.minimum(ahead[: n - width + 1], behind[width - 1 : n])
    start = places[: n - width + 1]
    return (start + ((found - start) & _LOW)).astype(np.int64)


def cells(texts: packed.Texts, length: int = LENGTH, part: int = PART) -> list[tuple[np.ndarray, ...]]:
    """Per text its cells: first string, string after the last, key, and hash of the bytes they cover."""
    n, sums = len(texts.data), packed.running(texts.data)
    strings = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    empty = np.zeros(0, np.int64)
    if not strings.any():
        return [(empty,) * 4] * len(texts)
    at = np.arange(n - part + 1)
    hashes = packed.span_hashes(sums, at, at + part)
    own = np.repeat(np.arange(len(texts)), strings)
    start = np.arange(len(own)) - np.repeat(np.cumsum(strings) - strings, strings) + texts.offsets[own]
    place = _smallest(hashes, length - part + 1)[start]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (own[1:] != own[:-1])))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    content = packed.span_hashes(sums, first, last + length)
    cuts = np.searchsorted(own[new], np.arange(len(texts) + 1))
    offset = texts.offsets[own[new]]
    columns = (first - offset, last + 1 - offset, hashes[place[new]].view(np.int64), content.view(np.int64))
    return [tuple(c[a:b] for c in columns) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _digest(text_col: str):
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def _store_cells(plain: DataFrame, length: int, path: str) -> DataFrame:
    """One row per text: a number, the digest ``node`` and the cells. Numbers hold once the files are written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(1)):
                columns = [list(c) for c in zip(*cells(texts, length), strict=True)]
                own = pa.array([next(numbers) for _ in range(hi - lo)])
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [own, batch.column(0).slice(lo, hi - lo), *(pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds, strict=True))],
                    ["text_no", "node", "first", "after", "key", "content"],
                )

    schema = "text_no long, node binary, first array<int>, after array<int>, key array<bigint>, content array<bigint>"
    plain.mapInArrow(run, schema).write.parquet(path)
    return plain.sparkSession.read.parquet(path)


def _cut(texts: DataFrame, length: int, single: bool) -> DataFrame:
    """The wanted cells of every text: their bytes, or (``single``) a digest of each of their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw = memoryview(batch.column(0)[row].as_buffer())
                rows = []
                for w in batch.column(1)[row].as_py():
                    cell = raw[w["first"] : w["after"] + length - 1]
                    if single:
                        rows += [(w["key"], w["content"], i, hashlib.blake2b(cell[i : i + length], digest_size=16).digest()) for i in range(w["after"] - w["first"])]
                    else:
                        rows.append((w["key"], w["content"], 0, bytes(cell)))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "content", "at", "bytes"])

    return texts.mapInArrow(run, "key long, content long, at int, bytes binary")


def _runs(flags: np.ndarray) -> list[int]:
    """Bounds of the runs of true flags: first, after the last, and so on."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0])))).tolist()


def _sort_cells(pieces: DataFrame, length: int) -> DataFrame:
    """Per cell the runs of its strings that another cell of its key repeats."""

    def found(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        flags = repeated_starts([np.frombuffer(b, np.uint8) for _, _, b in held], length)
        columns = [[k for k, _, _ in held], [c for _, c, _ in held], [_runs(f) for f in flags]]
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.list_(pa.int32()))], ["key", "content", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for key, content, piece in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key != last and size >= ARRAY_BYTES:
                    yield found(held)
                    held, size = [], 0
                held.append((key, content, piece))
                size += len(piece)
                last = key
        if held:
            yield found(held)

    rows = pieces.select("key", "content", "bytes").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(run, "key long, content long, runs array<int>").where("size(runs) > 0")


def repeated_ranges(docs: DataFrame, text_col: str = "text", length: int = LENGTH, most_sorted: int = MOST_SORTED) -> DataFrame:
    """``node`` (the text's digest) and ``ranges`` of its bytes to remove, for every text with repeats."""
    spark = docs.sparkSession
    shared_root(spark)
    plain = docs.select(_digest(text_col).alias("node"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stored = _store_cells(plain, length, fresh_dir(spark, "cells"))
    every = stored.select("text_no", F.inline(F.arrays_zip("first", "after", "key", "content")))
    # Stored before it is joined: Spark splits a hot key only if both sides come from a shuffle of their own.
    again = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").checkpoint()
    suspects = every.join(again, "key").checkpoint()

    distinct = suspects.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("text_no", "first", "after")).alias("of"))
    distinct = distinct.select("key", "content", "n", "of.*").checkpoint()
    kinds = distinct.groupBy("key").agg(F.count("*").alias("kinds"), F.sum(F.col("after") - F.col("first") + length - 1).alias("size")).where("kinds > 1").checkpoint()
    wanted = distinct.join(kinds, "key").withColumn("large", F.col("size") > most_sorted)
    wanted = wanted.groupBy("text_no").agg(
        *(F.collect_list(F.when(c, F.struct("key", "content", "first", "after"))).alias(n) for n, c in (("few", ~F.col("large")), ("many", F.col("large"))))
    )
    wanted = wanted.join(stored.select("text_no", "node"), "text_no").groupBy("node").agg(F.first("few").alias("few"), F.first("many").alias("many"))
    # One row for all copies of a text, so each cell is cut once and the bound on a key's cells holds.
    sources = plain.groupBy("node").agg(F.first("text").alias("text")).join(wanted, "node")
    sources = sources.select(F.col("text").cast("binary").alias("text"), "few", "many")
    pieces = fresh_dir(spark, "pieces")
    few = _cut(sources.where("size(few) > 0").select("text", "few"), length, False)
    few.write.parquet(pieces)
    repeated = [
        distinct.where("n > 1").select("key", "content", F.array(F.lit(0), F.col("after") - F.col("first")).alias("runs")),
        _sort_cells(spark.read.parquet(pieces), length).join(distinct.where("n = 1").select("key", "content"), ["key", "content"]),
    ]
    if not kinds.where(F.col("size") > most_sorted).isEmpty():
        strings = _cut(sources.where("size(many) > 0").select("text", "many"), length, True).distinct().checkpoint()
        twice = strings.groupBy("bytes").agg(F.count("*").alias("n")).where("n > 1").select("bytes")
        single = strings.join(twice, "bytes").groupBy("key", "content").agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("runs"))
        repeated.append(single.join(distinct.where("n = 1").select("key", "content"), ["key", "content"]))
    runs = repeated[0]
    for more in repeated[1:]:
        runs = runs.unionAll(more)
    moved = F.transform("runs", lambda x, i: x + F.col("first") + F.when(i % 2 == 1, length - 1).otherwise(0))
    ranges = suspects.join(runs, ["key", "content"]).groupBy("text_no").agg(F.flatten(F.collect_list(moved)).alias("ranges"))
    return ranges.join(stored.select("text_no", "node"), "text_no").groupBy("node").agg(F.first("ranges").alias("ranges")).checkpoint()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, most_sorted: int = MOST_SORTED) -> DataFrame:
    """Per document the ``kept`` bytes, ``n_bytes`` before, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Strings are judged on the texts as given, not on what is left of them. Copies are
    removed everywhere, so nothing of a repeated row of 200 bytes or more stays. Texts
    shorter than ``length`` are kept whole; a NULL text is an empty one. ``kept`` may break
    off inside a character.
    """
    ranges = repeated_ranges(docs, text_col, length, most_sorted)
    rows = docs.select(F.col(id_col), _digest(text_col).alias("node"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.join(ranges, "node", "left").select(id_col, "text", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, bounds in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                edges = np.zeros(len(text) + 1, np.int64)
                if bounds:
                    np.add.at(edges, bounds[::2], 1)
                    np.add.at(edges, bounds[1::2], -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((np.frombuffer(text, np.uint8)[~gone].tobytes() if bounds else text, len(text), int(gone.sum()), len(_runs(gone)) // 2))
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), [pa.binary(), pa.int64(), pa.int64(), pa.int64()], strict=True)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(run, f"{id_col} {rows.schema[0].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages of 200 bytes leaves of every document, as a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

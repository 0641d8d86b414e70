"""Near-duplicate documents by weighted MinHash.

A text is the bag of its runs of five words, each counted as often as it occurs. Two
texts are near-duplicates if their bags share at least 0.8 of what they hold together
(the smaller counts' sum over the larger counts' sum).

*Signatures* (BagMinHash). Every run of words owns a stream of random events in time, for
each unit of its count; each event falls on one of the signature's registers, which keep
their first. Counts are split at powers of two: one stream serves all units between two
powers, and an event counts if its unit lies below the actual count. So a run that occurs
a thousand times costs eleven streams, and texts agree in a register with a probability of
exactly their weighted similarity. Streams stop as soon as no register can change.

*Candidates.* Signatures are cut into bands; texts that agree in a band share a bucket.
Exact copies are one text from the start. In each bucket all texts are compared with
a few of them, the one that has most company in all its buckets and others chosen at
random, and what is found alike is merged. Buckets still holding different
groups are then settled completely. In a small bucket every text outside the largest group
is compared with the texts of all other groups. In a large one that would grow with the
square of its size, so its texts meet through their rarest runs of words instead: of two
texts that are 0.8 alike, the rarest ninth or so of their runs must have one in common.

*Verification* counts the shared runs exactly. Groups are what is linked, also through
others. Buckets, links and groups stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from epitally.llm import packed
from epitally.llm.components import connected_components
from epitally.workspace import fresh_dir, shared_root

SHINGLE = 5
SIMILARITY = 0.8
#: Texts that are 0.8 alike miss each other in all bands with a probability of 0.00003.
BANDS, ROWS = 20, 4
#: Texts chosen at random in each bucket that its others are compared with before the rest is settled.
RANDOM = 3
#: Texts of a bucket up to which its groups are compared directly.
SMALL_BUCKET = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: packed.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct run of words; a text of fewer words is one run."""
    spans = packed.words(texts)
    hashes = packed.word_hashes(texts, spans)
    starts, runs = packed.windows(hashes, spans.first, SHINGLE)
    owners = spans.owners()[starts]
    n = spans.counts()
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    for i in short.tolist():
        own = hashes[spans.first[i] : spans.first[i + 1]]
        runs = np.append(runs, packed.windows(own, np.array([0, len(own)]), len(own))[1])
    owners = np.concatenate([owners, short])
    keys = packed.mixed(runs + owners.astype(np.uint64) * _STEP)
    _, at, counts = np.unique(keys, return_index=True, return_counts=True)
    return owners[at], runs[at], counts


def signatures(owners: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The time of the first event in each of ``size`` registers of every text; infinite without words."""
    # Stream 0 serves the first unit of a count, stream j the units from 2**(j-1) up to 2**j.
    streams = 1 + np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    entry = np.repeat(np.arange(len(counts)), streams)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(streams) - streams, streams)
    seed = packed.mixed(hashes[entry] + level.astype(np.uint64) * _STEP)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    text, weight, time = owners[entry], counts[entry], np.zeros(len(entry))
    first = np.full(n_texts * size, np.inf)
    while len(text):
        seed = packed.mixed(seed + _STEP)
        where = packed.mixed(seed ^ _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
        unit = low + length * ((where & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32)
        register = ((where >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        counted = unit < weight
        np.minimum.at(first, text[counted] * size + register[counted].astype(np.int64), time[counted])
        going = time < first.reshape(n_texts, size).max(axis=1)[text]
        text, weight, time, seed, low, length = (v[going] for v in (text, weight, time, seed, low, length))
    return first.reshape(n_texts, size)


def band_hashes(texts: packed.Texts, bands: int = BANDS, rows: int = ROWS) -> list[np.ndarray | None]:
    """A hash for each band of every text's signature, None without words."""
    found = signatures(*shingles(texts), len(texts), bands * rows)
    joint = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(texts), axis=0)
    for r in range(rows):
        joint = packed.mixed(joint * _STEP + found[:, r::rows].view(np.uint64))
    return [row if ok else None for row, ok in zip(joint.view(np.int64), np.isfinite(found[:, 0]), strict=True)]


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted similarity of two bags, each given as sorted hashes and their counts."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def _bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, texts in packed.blocks(column):
        owners, hashes, counts = shingles(texts)
        order = np.lexsort((hashes, owners))
        first = np.searchsorted(owners[order], np.arange(len(texts) + 1))
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield hashes[order[a:b]], counts[order[a:b]]


def alike(texts: pa.Array, others: pa.Array, least: float = SIMILARITY) -> list[bool]:
    """Whether each text and the other one beside it are at least ``least`` alike.

    One that many are compared with comes in a row; its bag is made once. Bags take several
    times the space of their texts, so only those of about a megabyte are held at once.
    """
    runs, bags = pc.run_end_encode(others), _bags(texts)
    lengths = np.diff(runs.run_ends.to_numpy(), prepend=0).tolist()
    return [similar(bag, other) >= least for other, n in zip(_bags(runs.values), lengths, strict=True) for bag in islice(bags, n)]


def verified(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs ``a, b`` whose texts are at least ``least`` alike."""
    rows = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    rows = rows.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(alike(batch.column(2), batch.column(3), least), pa.bool_()))

    return rows.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def _digest(text_col: str):
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", least: float = SIMILARITY, random: int = RANDOM, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """``node, root`` for every distinct text that has near-duplicates; ``node`` is its MD5 digest."""
    spark = docs.sparkSession
    shared_root(spark)
    plain = docs.select(_digest(text_col).alias("node"), F.col(text_col).alias("text"))
    signed = packed.map_texts(plain, lambda t: {"bands": band_hashes(t)}, [StructField("bands", ArrayType(LongType()))], "node")
    signed = signed.where("bands is not null").dropDuplicates(["node"]).checkpoint()
    buckets = signed.select(F.explode("bands").alias("bucket"), "node").distinct()
    # What is summed up per bucket is stored before it is joined: Spark splits a hot bucket only
    # if both sides of a join come from a shuffle of their own.
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    buckets = buckets.join(shared, "bucket").checkpoint()

    out = fresh_dir(spark, "candidate-texts")
    plain.join(buckets.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text")).write.parquet(out)
    texts = spark.read.parquet(out)

    # The original of many altered copies shares most buckets with most of them.
    company = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    buckets = buckets.drop("members").join(company, "node").checkpoint()

    # Chances are drawn once for a text, so the buckets of a group mostly choose the same ones.
    chosen = [F.struct("company", "node"), *(F.xxhash64("node", F.lit(turn)) for turn in range(random))]
    centres = buckets.groupBy("bucket").agg(F.array(*(F.max_by("node", by) for by in chosen)).alias("b")).checkpoint()
    pairs = buckets.join(centres, "bucket").select(F.col("node").alias("a"), F.explode(F.array_distinct("b")).alias("b")).where("a <> b")
    links = verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, least).checkpoint()
    roots = connected_components(links)

    members = buckets.select("bucket", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = verified(_across(members, least=least, texts=texts, small_bucket=small_bucket).distinct(), texts, least).checkpoint()
    return roots if more.isEmpty() else connected_components(links.unionAll(more))


def _across(members: DataFrame, texts: DataFrame, least: float, small_bucket: int) -> DataFrame:
    """Pairs of texts from different groups of a bucket, among them all that are alike."""
    sizes = members.groupBy("bucket", "root").count()
    sizes = sizes.groupBy("bucket").agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.sum("count").alias("members"), F.count("*").alias("different"))
    members = members.join(sizes.where("different > 1").checkpoint(), "bucket").withColumn("outside", F.col("root") != F.col("largest")).checkpoint()

    small = members.where(F.col("members") <= small_bucket)
    outside = small.where("outside").select("bucket", F.col("node").alias("x"), F.col("root").alias("x_root"))
    pairs = outside.join(small.select("bucket", "node", "root"), "bucket").where("x_root <> root")
    pairs = pairs.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
    large = members.where(F.col("members") > small_bucket).groupBy("node").agg(F.first("root").alias("root"), F.max("outside").alias("outside")).checkpoint()
    return pairs if large.isEmpty() else pairs.unionAll(_with_rare_runs(large, texts, least))


def _with_rare_runs(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of texts of different groups, one of them ``outside``, that may be ``least`` alike.

    Texts of n and m runs that are alike share at least k = least / (1 + least) * (n + m) of
    them. With all runs in one order, the first n - k + 1 of the one and the first m - k + 1 of
    the other then have one in common. Rare runs come first in that order, so few texts meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in packed.blocks(batch.column(1)):
                owners, hashes, counts = shingles(block)
                entry = np.repeat(np.arange(len(counts)), counts)
                repeat = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
                own = owners[entry]
                sizes = np.bincount(own, minlength=hi - lo)
                runs = packed.mixed(hashes[entry] + repeat.astype(np.uint64) * _STEP).view(np.int64)
                nodes = batch.column(0).slice(lo, hi - lo).take(pa.array(own))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(runs), pa.array(sizes[own])], ["node", "run", "size"])

    runs = texts.join(members.select("node"), "node").select("node", "text").mapInArrow(run, "node binary, run long, size long").checkpoint()
    # A run that only one text has brings no texts together, but counts as one of the rarest.
    common = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1").checkpoint()
    own = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "run"))
    first = runs.join(common, "run").withColumn("place", place).where(F.col("place") <= F.col("size") * (1 - least) + 1 + 1e-6)
    first = first.join(members, "node").select("run", "node", "root", "outside", "size", "place").checkpoint()

    x, y = first.where("outside").alias("x"), first.alias("y")
    shared = F.ceil((F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-6)
    early = (F.col("x.place") <= F.col("x.size") - shared + 1) & (F.col("y.place") <= F.col("y.size") - shared + 1)
    pairs = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root")) & early)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document ``group_id``, the smallest id in its group, and ``group_size``, its documents.

    Copies share a group; a document without near-duplicates is a group of its own, and so
    is every text without words (NULL and empty ones too). Repeated rows count as copies.
    """
    roots = near_duplicate_groups(docs, text_col, **options)
    rows = docs.select(F.col(id_col), _digest(text_col).alias("node"), F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    rows = rows.join(roots, "node", "left").select(id_col, "worded", F.coalesce("root", "node").alias("root"))
    groups = rows.where("worded").groupBy("root").agg(F.min(id_col).alias("group_id"), F.count("*").alias("group_size")).checkpoint()
    found = rows.where("worded").join(groups, "root").select(id_col, "group_id", "group_size")
    return found.unionAll(rows.where("not worded").select(id_col, F.col(id_col), F.lit(1).cast("long")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with all their columns, but of each group only the one with the smallest id.

    Texts without words all stay. Of rows that repeat id and text, any one stays.
    """
    roots = near_duplicate_groups(docs, text_col, **options)
    worded = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(worded).groupBy(F.col(id_col).alias("id"), _digest(text_col).alias("node")).agg(F.count("*").alias("rows"))
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rows.groupBy("root").agg(F.sum("rows").alias("size"), F.min(F.struct("id", "node", "rows")).alias("stays")).where("size > 1")
    nodes = rows.join(groups, "root").select("node", "stays").distinct().checkpoint()

    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), _digest(text_col).alias("own"))
    whole = whole.join(nodes, whole["own"] == nodes["node"], "left")
    stays = (F.col("own") == F.col("stays.node")) & F.col(f"row.`{id_col}`").eqNullSafe(F.col("stays.id"))
    repeated = F.coalesce(F.col("stays.rows") > 1, F.lit(False))
    out = whole.where((F.col("stays").isNull() | stays) & ~repeated).select("row.*")
    if not nodes.where("stays.rows > 1").isEmpty():
        out = out.unionAll(whole.where(stays & repeated).dropDuplicates(["own"]).select("row.*"))
    return out


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return find_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))

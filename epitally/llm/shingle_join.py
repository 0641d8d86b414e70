"""Links documents whose sets of three-word runs are nearly the same, without missing any.

Take the sparse matrix that has a row for each document and a column for each run of words.
Its product with its own transpose holds the overlap of every two documents. That product is
never formed as a whole: only blocks that can hold a link are, and sizes alone rule out most.

*Blocks.* If two sets of n and m runs overlap in 90 of 100 of their union, they differ in at
most (n + m) / 19 runs. So when the columns are cut into one part more than that, the two
agree completely in at least one part. Each document gives a key for every part, made of the
runs that it has there, and documents that share a key share a block. No link is lost, and
texts that only share a passage hardly ever meet.

*Products.* In each block all documents are first multiplied with one, which has most company
in all its blocks; overlaps that are large enough link them. Copies and their variants then
form one group, and only blocks with several groups are gone through again. To multiply these
out would grow with the square of their size, so only the rows' rarest columns are joined: of
two linked documents, the rarest tenth or so of their runs must have one in common.

Documents, links and groups stay distributed, and equal sets are one row from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from epitally.llm import packed
from epitally.llm.components import connected_components
from epitally.workspace import fresh_dir, shared_root

SHINGLE = 3
#: Least overlap of two linked sets, in percent of their union.
PERCENT = 90
#: Largest against smallest size of the sets whose columns are cut into equally many parts.
SIZE_STEP = 1.5

_SALT = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: packed.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of words of all texts as ascending hashes, and where each text's begin.

    A text of fewer words is one run; a text without words has none.
    """
    spans = packed.words(texts)
    hashes = packed.word_hashes(texts, spans, lower=True)
    starts, runs = packed.windows(hashes, spans.first, SHINGLE)
    owners, n = spans.owners()[starts], spans.counts()
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    for i in short.tolist():
        own = hashes[spans.first[i] : spans.first[i + 1]]
        runs = np.append(runs, packed.windows(own, np.array([0, len(own)]), len(own))[1])
    owners = np.concatenate([owners, short])
    order = np.lexsort((runs, owners))
    owners, runs = owners[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    return runs[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def part_count(size: int | np.ndarray, percent: int = PERCENT) -> int | np.ndarray:
    """One part more than the runs in which two linked sets of up to ``size`` runs differ at most."""
    return 2 * size * (100 - percent) // (100 + percent) + 1


def part_keys(runs: np.ndarray, first: np.ndarray, percent: int = PERCENT) -> list[np.ndarray | None]:
    """Per set the keys of its parts, of which linked sets share one; None where only equal sets link.

    Both sets must be cut alike, so the number of parts goes by a class of sizes. A set that can
    be linked with one of the next class is cut for that class, too.
    """
    sizes = np.diff(first)
    bounds = [-(-100 // (100 - percent)) - 1]  # up to here, one difference is too much
    while bounds[-1] < sizes.max(initial=0):
        bounds.append(int(bounds[-1] * SIZE_STEP) + 1)
    upper = np.array([*bounds, int(bounds[-1] * SIZE_STEP) + 1])
    own = np.searchsorted(upper, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found: list[list[np.ndarray]] = [[] for _ in sizes]
    for level, joins in ((own, own > 0), (own + 1, (sizes > 0) & (100 * sizes >= percent * (upper[own] + 1)))):
        cut = np.flatnonzero(joins)
        parts = part_count(upper[level[cut]], percent)
        begin = np.concatenate(([0], np.cumsum(parts)))
        inside = joins[owner]
        held, mine = runs[inside], (np.cumsum(joins) - 1)[owner[inside]]
        # Runs ascend within a set and a part is a range of hashes, so each part's runs stand in a row.
        part = begin[mine] + (((held >> np.uint64(32)) * parts[mine].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=begin[-1]))))
        upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(packed.mixed(held + _SALT))))
        place = np.arange(begin[-1]) - np.repeat(begin[:-1], parts) + np.repeat(level[cut], parts) * (1 << 40)
        keys = packed.mixed(upto[ends[1:]] - upto[ends[:-1]] + packed.mixed(place.astype(np.uint64) + _SALT)).view(np.int64)
        for i, a, b in zip(cut.tolist(), begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            found[i].append(keys[a:b])
    return [np.concatenate(k) if k else None for k in found]


def _names(runs: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A name of 16 bytes for every set, the same for equal sets; None for empty ones."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(packed.mixed(runs * packed.MIX + salt)))) for salt in (_SALT, ~_SALT)]
    both = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
    return [row.tobytes() if n else None for row, n in zip(both, np.diff(first).tolist(), strict=True)]


def signed_documents(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the size of its set, the set's name ``node`` and the ``keys`` of its parts."""

    def compute(texts: packed.Texts) -> dict[str, object]:
        runs, first = shingle_sets(texts)
        return {"n_shingles": np.diff(first), "node": _names(runs, first), "keys": part_keys(runs, first, percent)}

    fields = [StructField("n_shingles", LongType()), StructField("node", BinaryType()), StructField("keys", ArrayType(LongType()))]
    return packed.map_texts(docs, compute, fields, id_col, text_col)


def overlaps(rows: packed.Texts, columns: packed.Texts, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many runs each row's text shares with the text ``column`` names for it; and how many both have.

    Rows of the same column follow one another and are multiplied with it at once.
    """
    (runs, first), (held, begins) = shingle_sets(rows), shingle_sets(columns)
    shared = np.zeros(len(rows), np.int64)
    ends = np.searchsorted(column, np.arange(len(columns)), "right").tolist()
    for c, (lo, hi) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        block, own = runs[first[lo] : first[hi]], held[begins[c] : begins[c + 1]]
        at = np.minimum(np.searchsorted(own, block), len(own) - 1)
        shared[lo:hi] = packed.totals(own[at] == block, first[lo : hi + 1] - first[lo])
    return shared, np.diff(first) + np.diff(begins)[column] - shared


def linked(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` whose overlap is at least ``percent`` in 100 of their union."""
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text that many are compared with comes in a row and is one column.
            columns = pc.run_end_encode(batch.column(3))
            each = np.searchsorted(columns.run_ends.to_numpy(), np.arange(batch.num_rows), "right")
            for lo, hi, block in packed.blocks(batch.column(2)):
                begin, end = int(each[lo]), int(each[hi - 1]) + 1
                shared, union = overlaps(block, packed.pack(columns.values.slice(begin, end - begin)), each[lo:hi] - begin)
                yield batch.slice(lo, hi - lo).select([0, 1]).filter(pa.array(100 * shared >= percent * union))

    return rows.mapInArrow(run, "a binary, b binary")


def _ordered(x: str, y: str) -> list[F.Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def shared_keys(signed: DataFrame) -> DataFrame:
    """``key, node`` for every key that several sets have, with the set's ``size`` and ``company``: the members of all its blocks."""
    nodes = signed.where("keys is not null").dropDuplicates(["node"])
    keys = nodes.select(F.explode("keys").alias("key"), "node", F.col("n_shingles").cast("int").alias("size"))
    # Written first, so that Spark can split a key that very many sets share.
    blocks = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    members = keys.join(blocks, "key").checkpoint()
    company = members.groupBy("node").agg(F.sum("members").alias("company"), F.first("size").alias("size")).checkpoint()
    return members.select("key", "node").join(company, "node").checkpoint()


def link_groups(members: DataFrame, signed: DataFrame, docs: DataFrame, percent: int = PERCENT, text_col: str = "text") -> DataFrame:
    """``node, root`` for every set that is linked with a different one; linked sets have one root.

    ``members`` come from ``shared_keys``; ``signed`` has ``node`` and the ``digest`` of a text for each document.
    """
    spark = docs.sparkSession
    # The text of one document stands for each set that shares a key with another.
    wanted = signed.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("digest").alias("digest")).checkpoint()
    plain = docs.select(_digest(text_col).alias("digest"), F.col(text_col).cast("string").alias("text"))
    out = fresh_dir(spark, "candidate-texts")
    # Copies go first and the digest stays the key, so texts are shuffled once.
    plain.groupBy("digest").agg(F.first("text").alias("text")).join(wanted, "digest").select("node", "text").write.parquet(out)
    texts = spark.read.parquet(out)

    centres = members.groupBy("key").agg(F.max(F.struct("company", "node", "size")).alias("centre")).select("key", "centre.node", "centre.size")
    centres = centres.withColumnsRenamed({"node": "centre", "size": "other"}).checkpoint()
    near = 100 * F.least("size", "other") >= percent * F.greatest("size", "other")
    pairs = members.join(centres, "key").where(near & (F.col("node") != F.col("centre")))
    pairs = pairs.select(*_ordered("node", "centre")).distinct().checkpoint()
    links = linked(pairs, texts, percent).checkpoint()
    roots = connected_components(links)

    members = members.select("key", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    more = linked(_between_groups(members, texts, percent).distinct().checkpoint(), texts, percent).checkpoint()
    return roots if more.isEmpty() else connected_components(links.unionAll(more))


def _between_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different groups of a block, among them all that are linked."""
    groups = members.groupBy("key", "root").count().groupBy("key")
    groups = groups.agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1").checkpoint()
    mixed = members.join(groups, "key").groupBy("node")
    mixed = mixed.agg(F.first("root").alias("root"), F.first("size").alias("size"), F.max(F.col("root") != F.col("largest")).alias("outside"))
    # Numbers take less space than names beside every column of a row.
    return _with_rare_columns(mixed.withColumn("number", F.monotonically_increasing_id()).checkpoint(), texts, percent)


def _with_rare_columns(rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows of different groups, one of them ``outside``, that may be linked.

    Linked sets of n and m runs share at least k = percent / (100 + percent) * (n + m) of them.
    With all columns in one order, the first n - k + 1 of the one and the first m - k + 1 of the
    other have one in common. Columns that few rows have come first in that order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in packed.blocks(batch.column(1)):
                runs, first = shingle_sets(block)
                own = batch.column(0).slice(lo, hi - lo).take(pa.array(np.repeat(np.arange(hi - lo), np.diff(first))))
                yield pa.RecordBatch.from_arrays([own, pa.array(runs.view(np.int64))], ["number", "run"])

    # Made from the texts each time; stored, they would take several times the space.
    entries = texts.join(rows, "node").select("number", "text").mapInArrow(run, "number long, run long")
    # A column of one row brings no rows together, but counts as one of the rarest.
    shared = entries.groupBy("run").agg(F.count("*").alias("rows")).where("rows > 1").checkpoint()
    own = Window.partitionBy("number")
    place = F.row_number().over(own.orderBy("rows", "run")) - F.count("*").over(own)
    first = entries.join(shared, "run").select("number", "run", place.alias("place")).join(rows, "number").withColumn("place", F.col("size") + F.col("place"))
    first = first.where(100 * (F.col("size") - F.col("place") + 1) >= percent * F.col("size")).drop("number").checkpoint()

    x, y = first.where("outside").alias("x"), first.alias("y")
    both = F.col("x.size") + F.col("y.size")
    # What is left from these places on must suffice for the overlap.
    enough = lambda side: (100 + percent) * (F.col(f"{side}.size") - F.col(f"{side}.place") + 1) >= percent * both
    pairs = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root")) & enough("x") & enough("y"))
    return pairs.select(*_ordered("x.node", "y.node"))


def _digest(text_col: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")))


def link_similar(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles``, the size of its set, and ``component_id``.

    That is the smallest id among all documents that links lead to, its own included. Texts
    without words (NULL and empty ones too) have no runs and are linked with nothing. Repeated
    rows are linked like copies. ``percent`` is 70 at least.
    """
    if not 70 <= percent < 100:
        raise ValueError("percent must be from 70 to 99")
    shared_root(docs.sparkSession)
    rows = docs.select(F.struct(docs[id_col].alias("id"), _digest(text_col).alias("digest")).alias("own"), docs[text_col].alias("text"))
    signed = signed_documents(rows, percent, "own", "text").select("own.*", "n_shingles", "node", "keys").checkpoint()
    members = shared_keys(signed)
    # All keys take most of the space. Without them here, Spark can delete what was stored of them.
    signed = signed.drop("keys").checkpoint()
    roots = link_groups(members, signed, docs, percent, text_col)

    smallest = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    groups = smallest.join(roots, "node", "left").where("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "node")).checkpoint()
    least = groups.groupBy("root").agg(F.min("least").alias("component")).checkpoint()
    groups = groups.join(least, "root").select("node", "component").checkpoint()
    found = signed.select("id", "n_shingles", "node").join(groups, "node", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def similar_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are nearly the same by their sets of three-word runs."""
    return link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))

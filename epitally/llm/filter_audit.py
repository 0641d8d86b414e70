"""Shows how text filters work together: what each removes in any order, and its fair share.

Five filters may run in 120 orders. What a set of them removes does not depend on its
order, so the 32 sets (coalitions) tell everything: a step of an order removes what its
coalition removes beyond the one before it.

A filter's fair share is its Shapley value, the mean of what it removes over all orders. It
comes from the coalitions' potentials (Hart and Mas-Colell): the potential P of no filter is
0, and that of a set of k filters is (removed by the set + the sum of P of all sets with one
filter less) / k. A filter's share is P of all filters minus P of all but this one.

Documents are reduced to counts by source, failed filters and labels before anything else;
the potentials are worked out on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from epitally.llm import packed
from epitally.workspace import shared_root

#: Each filter's bit in a set of filters is its place here.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
ALL = SETS - 1
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(p) for p in permutations(FILTERS)]

_SIGNS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
_COUNTS = ["removed", "good", "toxic"]


def failed_filters(texts: packed.Texts) -> np.ndarray:
    """Per text the set of failed filters among A to D, as bits.

    A: under 200 words. B: under half of the words are different ones. C: over 2 in 100
    characters are capitals A-Z. D: the text holds a sign of programs or tables.
    """
    spans = packed.words(texts)
    n = spans.counts()
    keys = packed.mixed(packed.word_hashes(texts, spans) + spans.owners().astype(np.uint64) * packed.MIX)
    _, first = np.unique(keys, return_index=True)
    different = np.bincount(spans.owners()[first], minlength=len(texts))
    data, count = texts.data, lambda inside: packed.totals(inside, texts.offsets)
    fails = [
        n < 200,
        100 * different < 50 * n,
        100 * count((data >= 65) & (data <= 90)) > 2 * count((data & 0xC0) != 0x80),
        count(_SIGNS[data]) > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``part, failed, removed, good, toxic``: documents, good and toxic ones, by part and set of failed filters.

    Filter E fails copies: texts that a document with a smaller id has too. Copies fail the
    other filters alike, so one pass over the texts and one aggregation by their digest find
    the first of each; nothing is joined back to the documents.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        text.alias("text"),
        F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
    )
    fields = [rows.schema["doc_id"], rows.schema["part"], rows.schema["digest"], StructField("failed", IntegerType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                failed = pa.array(failed_filters(texts), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), failed], [f.name for f in fields])

    known = labels.where(labels[id_col].isNotNull()).groupBy(labels[id_col].alias("doc_id"))
    known = known.agg(F.max(F.when(labels["quality"] == 1, 1)).alias("good"), F.max(F.when(labels["toxic"] == 1, 1)).alias("toxic"))
    shared_root(docs.sparkSession)
    found = rows.mapInArrow(run, StructType(fields)).join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()

    # Documents by part, failed filters and labels, first without E; then those that E keeps, too.
    kinds = ["part", "failed", "good", "toxic"]
    firsts = found.groupBy("digest").agg(F.min_by(F.struct(*kinds), F.struct("doc_id", *kinds)).alias("first"), F.count("*").alias("rows"))
    # Either way a document is counted once: as the first of its text here, or as a copy below.
    first = firsts.groupBy("first").count().select("first.*", F.col("count").alias("rows"))
    every = found.groupBy(*kinds).agg(F.count("*").alias("rows"))
    copies = every.unionAll(first.select(*kinds, -F.col("rows"))).withColumn("failed", F.col("failed").bitwiseOR(COPY))
    return (
        first.select(*kinds, "rows")
        .unionAll(copies.select(*kinds, "rows"))
        .groupBy("part", "failed")
        .agg(F.sum("rows").alias("removed"), F.sum(F.col("rows") * F.col("good")).alias("good"), F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))
    )


def removed_by_set(counts: np.ndarray) -> np.ndarray:
    """From documents by failed set (last axis) to documents that each set of filters removes."""
    sets = np.arange(SETS)
    return counts @ ((sets[:, None] & sets[None, :]) != 0).astype(np.int64)


def potentials(removed: np.ndarray) -> np.ndarray:
    """Potential of every set of filters, times the number of orders, which makes it whole."""
    out = np.zeros_like(removed)
    for s in range(1, SETS):
        own = [1 << i for i in range(len(FILTERS)) if s >> i & 1]
        out[..., s] = (len(ORDERS) * removed[..., s] + sum(out[..., s ^ b] for b in own)) // len(own)
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row for each part, order of the filters and step.

    ``kept``: documents left after the step; ``removed``: by the step; ``redundant``: failing
    its filter but gone before; ``unique_fails``: failing this filter only; ``good_lost`` and
    ``toxic_lost``: removed ones labelled so; ``shapley``: removed by the filter, summed over
    all orders. A NULL text is empty, a NULL part the empty string. Of rows that repeat id and
    text one counts as the first, the others as copies. An id labelled twice has both labels.
    """
    counted = count_failures(docs, labels, id_col, text_col, part_col)
    rows = counted.groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("sets"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    steps = np.array([[FILTERS.index(c) for c in order] for order in ORDERS])
    after = np.cumsum(1 << steps, axis=1)
    own, before = 1 << steps, after - (1 << steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = np.zeros((len(_COUNTS), SETS), np.int64)
                for s in sets:
                    counts[:, s["failed"]] = [s[name] for name in _COUNTS]
                gone, good, toxic = removed_by_set(counts)
                potential = potentials(gone)
                removed = gone[after] - gone[before]
                columns = [
                    counts[0].sum() - gone[after],
                    removed,
                    gone[own] - removed,
                    gone[ALL] - gone[ALL ^ own],
                    good[after] - good[before],
                    toxic[after] - toxic[before],
                    potential[ALL] - potential[ALL ^ own],
                ]
                n = steps.shape[1]
                head = [pa.array([part] * steps.size), pa.array(np.repeat(ORDERS, n)), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(ORDERS)))]
                yield pa.RecordBatch.from_arrays([*head, *(pa.array(c.ravel()) for c in columns)], ["part", "filter_order", "step", *names])

    fields = [StructField("part", StringType()), StructField("filter_order", StringType()), StructField("step", IntegerType())]
    return rows.mapInArrow(run, StructType([*fields, *(StructField(n, LongType()) for n in names)]))


def filter_audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five common text filters work together on each source of the documents."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))

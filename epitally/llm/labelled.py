"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from epitally.llm import packed


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a split that never depends on the data's order."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % parts


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    most: tuple[int, int],
    allowed: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Up to ``most`` documents labelled 0 and 1 (columns ``doc_id, text, label``), chosen by a hash of the id.

    Rows without an id or label are left out; an id labelled both ways counts as 1. The
    chosen labels are few by construction, so they are sent to the tasks that read the texts.
    An id on several rows gives one document, with the text that sorts last, so that
    repeated rows cannot enlarge the sample.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    if allowed is not None:
        known = known.where(allowed)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("label = 0").orderBy(*order).limit(most[0]).unionAll(known.where("label = 1").orderBy(*order).limit(most[1]))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))


def found_in(sample: DataFrame, compute: Callable[[packed.Texts], object], kind: DataType) -> DataFrame:
    """What ``compute`` finds in each text of a labelled sample, as columns ``doc_id, label, found``."""
    rows = sample.select("doc_id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(2)):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), packed.column(compute(texts), kind)], ["doc_id", "label", "found"])

    schema = StructType([rows.schema[0], StructField("label", IntegerType()), StructField("found", kind)])
    return rows.mapInArrow(run, schema)


def gather(sample: DataFrame, compute: Callable[[packed.Texts], object], kind: DataType) -> pa.Table:
    """The rows of ``found_in`` on the driver, sorted by id; texts stay in the tasks."""
    return found_in(sample, compute, kind).toArrow().sort_by("doc_id")

"""Texts as flat byte arrays, so that whole batches are handled by numpy at once.

Tasks receive Arrow batches. ``blocks`` cuts a batch into pieces of about a
megabyte of UTF-8 text (a longer text is a piece of its own), which bounds the
memory of every operator built on it whatever the batch size. Words are runs of
bytes of a class; hashes of spans are read off one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Texts number i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Word number w is ``data[starts[w]:ends[w]]``; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pack(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; NULL becomes the empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def column(values, kind: DataType) -> pa.Array:
    """An Arrow array of a Spark type, also where every value is NULL."""
    return pa.array(values, to_arrow_type(kind))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive row ranges ``lo:hi`` of a column with their texts, each about ``size`` bytes."""
    whole = pack(column)
    lo, n = 0, len(whole)
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(whole.offsets, whole.offsets[lo] + size, "right")) - 1)
        a, b = whole.offsets[lo], whole.offsets[hi]
        yield lo, hi, Texts(whole.data[a:b], whole.offsets[lo : hi + 1] - a)
        lo = hi


def byte_class(inside: str) -> np.ndarray:
    """Table of the bytes that the regular-expression class ``inside`` matches, as code points below 256."""
    import re

    found = re.compile(f"[{inside}]")
    return np.array([bool(found.match(chr(b))) for b in range(256)])


#: Words between blanks: anything but space, tab, newline, vertical tab, form feed and return.
NON_BLANK = byte_class(r"^\x20\x09-\x0D")
#: Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(r"^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F")
#: Each byte with A-Z turned to a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def words(texts: Texts, inside: np.ndarray = NON_BLANK) -> Words:
    """Maximal runs of bytes of the class ``inside``; a run ends with its text.

    The table may also number several classes from 1; a run then keeps to one of them.
    """
    member = inside[texts.data]
    cut = np.zeros(len(member) + 1, bool)
    cut[texts.offsets] = True
    if len(member):
        cut[1:-1] |= member[1:] != member[:-1]
    starts = np.flatnonzero((member != 0) & cut[:-1])
    ends = np.flatnonzero((member != 0) & cut[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    up, down = _powers(max(2 * BLOCK_BYTES, 1 << int(n + 1).bit_length()))
    return up[: n + 1], down[: n + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def running(data: np.ndarray) -> np.ndarray:
    """Running sum from which ``span_hashes`` reads the hash of any span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(len(data))[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span: equal bytes give equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums) - 1)[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, spans: Words, lower: bool = False) -> np.ndarray:
    return span_hashes(running(LOWER[texts.data] if lower else texts.data), spans.starts, spans.ends)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` words that lies within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    joint = np.zeros(n, np.uint64)
    for j in range(size):
        joint = (joint ^ hashes[j : j + n]) * MIX
        joint ^= joint >> np.uint64(31)
    inside = np.ones(n, bool)
    for back in range(1, size):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    starts = np.flatnonzero(inside)
    return starts, mixed(joint[starts])


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range ``first[i]:first[i + 1]``, 0 where it is empty."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def passages(texts: Texts, inside: np.ndarray, size: int) -> list[list[str]]:
    """Every text cut into passages of ``size`` words; the last may have fewer."""
    spans, out = words(texts, inside), []
    for a, b in zip(spans.first[:-1], spans.first[1:], strict=True):
        out.append([texts.data[spans.starts[s] : spans.ends[min(s + size, b) - 1]].tobytes().decode("utf-8", "replace") for s in range(a, b, size)])
    return out


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], dict[str, object]],
    fields: list[StructField],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and what ``compute`` returns for a block of texts.

    Only the two named columns are read, so others may have any name.
    """
    rows = docs.select(docs[id_col], docs[text_col].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for lo, hi, texts in blocks(batch.column(1)):
                found = compute(texts)
                columns = [c if isinstance(c := found[f.name], pa.Array) else column(c, f.dataType) for f in fields]
                yield pa.RecordBatch.from_arrays([ids.slice(lo, hi - lo), *columns], [id_col, *(f.name for f in fields)])

    return rows.mapInArrow(run, StructType([rows.schema[0], *fields]))

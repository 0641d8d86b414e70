"""Token ids of texts, encoding every distinct chunk of text once.

Tokenizers split a text at blanks before they look for tokens, so the ids of a text are
those of its chunks in a row. Language repeats its words: a task remembers the ids of the
chunks it has met and calls the tokenizer for new ones only. When its memory is full, it
forgets the chunks that did not come again, which are most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks remembered, about; beyond it a task forgets the rare ones to bound its memory.
MOST_CHUNKS = 500_000


def flat(found: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and where each list begins."""
    begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))))
    return np.fromiter(chain.from_iterable(found), np.int32, int(begins[-1])), begins


class _Numbers(dict):
    """Numbers chunks as they are first looked up."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


class ChunkCodes:
    """``encode`` gives the ids of each of a list of chunks, in the form of ``flat``."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_CHUNKS):
        self.encode, self.most = encode, most
        self.numbers, self.ids, self.begins = _Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        #: Which chunks came again in a later call than their first, since chunks were last forgotten.
        self.again = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keeps the chunks that came again; none if these alone fill half of the memory."""
        kept = self.again if 2 * np.count_nonzero(self.again) <= self.most else np.zeros(len(self.again), bool)
        lengths = np.diff(self.begins)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.begins = np.concatenate(([0], np.cumsum(lengths[kept])))
        self.numbers = _Numbers((chunk, number) for number, chunk in enumerate(compress(self.numbers, kept.tolist())))
        self.again = np.zeros(len(self.numbers), bool)

    def _codes(self, chunks: Iterable[str], count: int) -> np.ndarray:
        """The number of each chunk; new ones are encoded."""
        if len(self.numbers) > self.most:
            self._forget()
        known = len(self.numbers)
        codes = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, count)
        self.again[codes[codes < known]] = True
        if len(self.numbers) > known:
            ids, begins = self.encode(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
            self.ids = np.concatenate([self.ids, ids])
            self.begins = np.concatenate([self.begins, self.begins[-1] + begins[1:]])
            self.again = np.concatenate([self.again, np.zeros(len(self.numbers) - known, bool)])
        return codes

    def _ids(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.begins[codes + 1] - self.begins[codes]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.begins[codes] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, upto[sizes]

    def texts(self, chunked: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each given as its chunks, in a row; and where each text's ids begin."""
        sizes = np.concatenate(([0], np.cumsum(np.fromiter(map(len, chunked), np.int64, len(chunked)))))
        return self._ids(self._codes(chain.from_iterable(chunked), int(sizes[-1])), sizes)

    def spaced(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``texts``, for texts whose chunks stand between blanks; None has no chunks.

        Each distinct chunk is looked up once, whatever its number.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        sizes = np.concatenate(([0], np.cumsum(pc.list_value_length(split).fill_null(0).to_numpy(), dtype=np.int64)))
        chunks = split.flatten().dictionary_encode()
        codes = self._codes(chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), len(chunks.dictionary))
        return self._ids(codes[chunks.indices.to_numpy()], sizes)

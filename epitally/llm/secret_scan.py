"""Secrets in texts: regular expressions behind a trigram index.

Most texts hold no secret, and most rules name fixed text ("AKIA", "secret"). From
each rule's expression a Boolean query over trigrams is derived that every match
must satisfy. Per batch, an inverted index lists the texts holding each trigram
asked for; the postings are joined as the query says, and only the texts left are
searched with the expression itself. A rule without mandatory trigrams reads every
text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as sre
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from epitally.llm import packed

#: Alternatives followed while deriving a query; beyond it a part counts as unknown text.
MOST_STRINGS = 64

#: A query is True (every text), a trigram, or ("and" | "or", parts).
Query = bool | str | tuple


def _join(how: str, parts: list[Query]) -> Query:
    """Joins queries, with True for "no condition"."""
    if how == "or" and any(p is True for p in parts):
        return True
    kept = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not kept else kept[0] if len(kept) == 1 else (how, tuple(kept))


def _trigrams(strings: set[str]) -> Query:
    def of(s: str) -> Query:
        raw = s.encode()
        return _join("and", [raw[i : i + 3].decode("latin-1") for i in range(len(raw) - 2)])

    return _join("or", [of(s) for s in sorted(strings)]) if strings else True


def _walk(nodes) -> tuple[set[str] | None, Query]:
    """The strings that a part of an expression can match (None: unknown), and the query of what lies in it."""
    strings, found, whole = {""}, [], True

    def unknown() -> None:
        nonlocal strings, whole
        found.append(_trigrams(strings))
        strings, whole = {""}, False

    def either(options: set[str] | None) -> None:
        nonlocal strings
        if options is None or len(strings) * len(options) > MOST_STRINGS:
            unknown()
        else:
            strings = {a + b for a in strings for b in options}

    for op, value in nodes:
        if op is sre.LITERAL:
            either({chr(value).lower()})
        elif op is sre.IN and all(k is sre.LITERAL for k, _ in value):
            either({chr(v).lower() for _, v in value})
        elif op is sre.SUBPATTERN or op is sre.BRANCH:
            options = [_walk(x) for x in (value[1] if op is sre.BRANCH else [value[-1]])]
            if all(s is not None for s, _ in options):
                either(set().union(*(s for s, _ in options)))
            else:
                unknown()
                found.append(_join("or", [q if s is None else _trigrams(s) for s, q in options]))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, part = value
            inner, query = _walk(part)
            if inner is not None and (least, most) in ((0, 1), (1, 1)):
                either(inner | ({""} if least == 0 else set()))
            else:
                unknown()
                if least:
                    found.append(query if inner is None else _trigrams(inner))
        elif op is not sre.AT:
            unknown()
    if whole:
        return strings, _trigrams(strings)
    return None, _join("and", [*found, _trigrams(strings)])


def trigram_query(pattern: str) -> Query:
    """A condition on a text's lower-cased trigrams that every match of ``pattern`` meets."""
    return _walk(parser.parse(pattern))[1]


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` from left to right whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @cached_property
    def find(self) -> re.Pattern:
        return re.compile(self.pattern)

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in self.find.finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


#: Assignments of credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = [
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Published formats of service credentials.
SERVICE_RULES = [
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
RULES = BASE_RULES + SERVICE_RULES


def _leaves(query: Query) -> Iterator[str]:
    if isinstance(query, str):
        yield query
    elif isinstance(query, tuple):
        for part in query[1]:
            yield from _leaves(part)


class TrigramIndex:
    """Postings of the trigrams that some rules ask for; built anew for every batch of texts."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.numbers = {t: i + 1 for i, t in enumerate(sorted({t for r in rules for t in _leaves(r.query)}))}
        self.table = np.zeros(1 << 24, np.uint8 if len(self.numbers) < 255 else np.uint32)
        for t, i in self.numbers.items():
            self.table[int.from_bytes(t.encode("latin-1"), "big")] = i

    def candidates(self, texts: packed.Texts) -> list[np.ndarray]:
        """Per rule, which texts meet its query."""
        low = packed.LOWER[texts.data].astype(np.int32)
        asked = self.table[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else self.table[:0]
        at = np.flatnonzero(asked)
        postings = np.zeros((len(self.numbers) + 1, len(texts)), bool)
        postings[asked[at], np.searchsorted(texts.offsets, at, "right") - 1] = True

        def meet(query: Query) -> np.ndarray:
            if query is True:
                return np.ones(len(texts), bool)
            if isinstance(query, str):
                return postings[self.numbers[query]]
            return (np.logical_and if query[0] == "and" else np.logical_or).reduce([meet(q) for q in query[1]])

        return [meet(r.query) for r in self.rules]

    def spans(self, texts: packed.Texts) -> list[list[tuple[int, int, int]]]:
        """Per text, (start, number of the rule, end) of every match, sorted; offsets in characters."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        asked = np.array(self.candidates(texts)).reshape(len(self.rules), len(texts))
        for i in np.flatnonzero(asked.any(axis=0)).tolist():
            text = texts.text(i)
            for k in np.flatnonzero(asked[:, i]).tolist():
                found[i] += [(a, k, b) for a, b in self.rules[k].spans(text)]
            found[i].sort()
        return found


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the matches of all rules as ``kind:start:end``, by start, then by the rules' order.

    Also ``n_assign``, ``n_access``, ``n_hex`` and the digest of the matches of these three.
    A NULL text is an empty one and has none; repeated rows are scanned one by one. Offsets
    count characters, the end exclusive. Matches of one rule never overlap; those of several may.
    """
    held: list[TrigramIndex] = []

    def compute(texts: packed.Texts) -> dict[str, object]:
        if not held:
            held.append(TrigramIndex(rules))
        found = held[0].spans(texts)
        names = [r.kind for r in rules]
        base = {r.kind for r in BASE_RULES}
        said = lambda spans: ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        out: dict[str, object] = {f"n_{k.kind}": [sum(names[x[1]] == k.kind for x in spans) for spans in found] for k in BASE_RULES}
        own = [said([x for x in spans if names[x[1]] in base]) for spans in found]
        return out | {"base_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in own], "spans": [said(x) for x in found]}

    fields = [StructField(f"n_{r.kind}", LongType()) for r in BASE_RULES]
    return packed.map_texts(docs, compute, [*fields, StructField("base_sha256", StringType()), StructField("spans", StringType())], id_col, text_col)


def redact_secrets(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every match replaced by ``mark``; overlapping matches become one mark.

    All rows and columns stay, and texts without a match are unchanged.
    """
    schema, place = docs.schema, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in batches:
            for lo, hi, texts in packed.blocks(batch.column(place)):
                part, spans = batch.slice(lo, hi - lo), index.spans(texts)
                if any(spans):
                    column = part.column(place).to_pylist()
                    for i, found in enumerate(spans):
                        if found:
                            column[i] = _without(column[i], found, mark)
                    part = part.set_column(place, part.schema.field(place), pa.array(column, part.column(place).type))
                yield part

    return docs.mapInArrow(run, schema)


def _without(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    kept, upto = [], 0
    for a, _, b in spans:
        if a >= upto:
            kept += [text[upto:a], mark]
        upto = max(upto, b)
    return "".join([*kept, text[upto:]])


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic kinds, and all spans."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

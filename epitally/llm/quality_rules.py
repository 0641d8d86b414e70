"""Quality rules: boosted trees over statistics of a text.

Statistics say what is wrong with a page better than its words do: symbols in every
word, lines and phrases repeated over and over, shouting. Trees learn from labelled
texts where the limits lie. More symbols, repeated lines or repeated phrases can
never raise a score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField

from epitally.llm import boosted_trees, packed
from epitally.llm.labelled import gather, labelled_sample

#: Texts of each class that the trees are fitted on, at most.
SAMPLE = 4_000
#: Texts scored below this are dropped.
LEAST_SCORE = 0.5
FEWEST_WORDS = 10
PHRASE = 5

_SYMBOLS = packed.byte_class(r"#*$%&|<>")
_NEWLINE = packed.byte_class("\n")
_IN_LINE = ~_NEWLINE
_UPPER = packed.byte_class("A-Z")
_LETTER = packed.byte_class("A-Za-z")
_DIGIT = packed.byte_class("0-9")
_STOP = packed.byte_class(".!?")
_BANG = packed.byte_class("!")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and the direction in which each may move a score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_phrase_share": -1,
    "distinct_word_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "stops_per_word": 0,
    "bangs_per_word": -1,
    "words_per_line": 0,
}


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once with the same owner, and which are not the first of their kind."""
    keys = packed.mixed(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.concatenate((ordered[1:] == ordered[:-1], [False])) if len(keys) else np.zeros(0, bool)
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same[:-1]
    more = later.copy()
    more[order] |= same
    return more, later


def statistics(texts: packed.Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts of every text, and the features of the trees."""
    spans = packed.words(texts)
    owners, n_words = spans.owners(), spans.counts()
    hashes = packed.word_hashes(texts, spans)
    per_text = lambda table: packed.totals(table[texts.data], texts.offsets)

    starts, phrases = packed.windows(hashes, spans.first, PHRASE)
    more, _ = _repeated(owners[starts], phrases)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts[more]] += 1
    edges[starts[more] + PHRASE] -= 1
    in_repeat = np.cumsum(edges[:-1]) > 0

    lines = packed.words(texts, _IN_LINE)
    with_word = np.searchsorted(spans.starts, lines.ends) > np.searchsorted(spans.starts, lines.starts)
    _, later_line = _repeated(lines.owners()[with_word], packed.word_hashes(texts, lines)[with_word])
    line_owners = lines.owners()[with_word]
    n_lines = np.bincount(line_owners, minlength=len(texts))
    _, later_word = _repeated(owners, hashes)

    points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    counts = {
        "n_words": n_words,
        "word_chars": packed.totals(points[spans.ends] - points[spans.starts], spans.first),
        "n_symbols": per_text(_SYMBOLS),
        "n_dup_lines": np.bincount(line_owners[later_line], minlength=len(texts)),
        "n_repeat_words": packed.totals(in_repeat, spans.first),
    }
    some, letters = np.maximum(n_words, 1), np.maximum(per_text(_LETTER), 1)
    features = [
        np.log1p(n_words),
        counts["word_chars"] / some,
        counts["n_symbols"] / some,
        counts["n_dup_lines"] / np.maximum(n_lines, 1),
        counts["n_repeat_words"] / some,
        1 - packed.totals(later_word, spans.first) / some,
        per_text(_UPPER) / letters,
        per_text(_DIGIT) / np.maximum(counts["word_chars"], 1),
        per_text(_STOP) / some,
        per_text(_BANG) / some,
        n_words / np.maximum(n_lines, 1),
    ]
    return counts, np.stack(features, axis=1)


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosted_trees.BoostedTrees:
    """Trees fitted on at most ``sample`` labelled texts of each class; only their statistics leave the tasks."""
    rows = labelled_sample(docs, labels, "quality", (sample, sample))

    found = gather(rows, lambda texts: list(statistics(texts)[1]), ArrayType(DoubleType()))
    x = np.array(found["found"].to_pylist()).reshape(-1, len(FEATURES))
    return boosted_trees.fit(x, found["label"].to_numpy().astype(float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, rules: boosted_trees.BoostedTrees, least: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its counts, ``base_failed``, ``kept`` and ``score``.

    A text fails outright with fewer than 10 words, or with more than a fifth of its words
    in phrases of five that it repeats; others are kept if the trees score them ``least``
    or more. A NULL text counts as empty, and so fails. Repeated rows are judged one by one.
    """

    def compute(texts: packed.Texts) -> dict[str, object]:
        counts, x = statistics(texts)
        failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
        score = rules.score(x)
        return counts | {"base_failed": failed, "kept": ~failed & (score >= least), "score": score}

    fields = [StructField(n, LongType()) for n in COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("score", DoubleType())]
    return packed.map_texts(docs, compute, fields, id_col, text_col)


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document, by trees fitted on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, rules)

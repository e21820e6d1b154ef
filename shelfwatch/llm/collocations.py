"""Phrases whose words stand together more often than their parts would suggest.

Every word of a text begins a suffix, cut after three words or where a piece ends.
All suffixes together form a tree in which each phrase is a node, and the leaves
below a node add up to its occurrences. The tree is never whole: it is partitioned
by the suffixes' first words into groups that fit a memory budget, and each group's
subtree is built on its own. A word too frequent for one group is split by the
word that follows it. Each task first merges equal suffixes of its own texts.

Words are told apart by 64-bit hashes while counting. Two different words with one
hash would fail the job rather than change a count.

A null text counts as an empty one and a null language as ``und``. Repeated rows
count as often as they appear, extra columns are ignored, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import mix, text_slices, word_hashes
from shelfwatch.session import materialise

UNKNOWN = "und"
LEAST = 10  # occurrences of a phrase worth looking at
BEST = 2000  # phrases of each language in the result
COVERED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
GROUP_SUFFIXES = 2_000_000  # suffixes whose subtree one task holds
MERGED_WORDS = 1 << 20  # words of which a task merges equal suffixes at once
MOST_SPLIT = 1_000_000  # words that may be split among groups, as every task knows them
ROW_LEAVES = 1024
LEAF = np.dtype([("first", "<u8"), ("second", "<u8"), ("third", "<u8"), ("count", "<i8")])
_WORDS = ["first", "second", "third"]
_U = np.uint64

_CUTS = np.zeros(256, bool)
_CUTS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[_CUTS] = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    languages = pc.fill_null(batch.column("lang"), UNKNOWN)
    for language in languages.unique().to_pylist():
        yield language, batch.column("text").filter(pc.equal(languages, language))


def _starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in ``data``, in which only spaces and tabs separate them."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as an array of lower-case strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    text = _LOWER[data[at]].tobytes()
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])


def count_words(docs: DataFrame) -> DataFrame:
    """lang, key (the word's hash), word and its occurrences."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language, texts in _by_language(batch):
            for _, data, offsets in text_slices(texts):
                plain = _PLAIN[data]
                words, _ = word_hashes(plain, offsets)
                keys, at, counts = np.unique(words, return_index=True, return_counts=True)
                starts, ends = _starts(plain, offsets)
                found = _strings(data, starts[at], ends[at]).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), found, pa.array(counts)],
                    ["lang", "key", "word", "n"],
                )

    found = tables.map_batches(docs, step, "lang string, key long, word string, n long")
    return found.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _merged(leaves: np.ndarray) -> np.ndarray:
    """Equal suffixes added up, sorted so that each node's leaves lie together."""
    if not len(leaves):
        return leaves
    places, known = [], []
    for name in _WORDS:
        keys, place = np.unique(leaves[name], return_inverse=True)
        known.append(keys)
        places.append(place)
    if len(known[0]) * len(known[1]) * len(known[2]) < 1 << 62:
        packed = (places[0] * len(known[1]) + places[1]) * len(known[2]) + places[2]
        order = np.argsort(packed)
        new = np.diff(packed[order], prepend=-1) != 0
    else:
        order = np.lexsort(places[::-1])
        new = np.any([np.diff(place[order], prepend=-1) != 0 for place in places], axis=0)
    out = leaves[order[new]]
    out["count"] = np.add.reduceat(leaves["count"][order], np.flatnonzero(new))
    return out


def _suffixes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The suffix that each word begins; 0 stands for no word."""
    for _, data, offsets in text_slices(texts):
        plain = _PLAIN[data]
        words, at = word_hashes(plain, offsets)
        starts, _ = _starts(plain, offsets)
        # Words follow each other if no cut and no end of a row lies between them.
        piece = np.cumsum(_CUTS[data])[starts] + np.repeat(np.arange(len(at) - 1), np.diff(at))
        out = np.zeros(len(words), LEAF)
        out["first"], out["count"] = words, 1
        follows = piece[1:] == piece[:-1]
        out["second"][:-1] = words[1:] * follows
        out["third"][:-2] = words[2:] * (follows[1:] & follows[:-1])
        yield out


def _groups(leaves: np.ndarray, salt: int, split: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix, by its first word or, where that one is split, its first two."""
    prefix = leaves["first"] + _U(salt)
    if len(split):
        place = np.minimum(np.searchsorted(split, prefix), len(split) - 1)
        prefix = np.where(split[place] == prefix, prefix ^ mix(leaves["second"] + _U(1)), prefix)
    return (mix(prefix) % _U(groups)).astype(np.int64)


def _salt(language: str) -> int:
    """Keeps a word's suffixes in different languages apart."""
    data = np.frombuffer(language.encode() or b"\0", np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]))[0].sum(dtype=np.uint64))


def suffix_rows(docs: DataFrame, split: list[tuple[str, int]], groups: int) -> DataFrame:
    """lang, part (its group) and up to ROW_LEAVES packed suffixes in each row."""
    salted = np.sort(np.array([key % (1 << 64) for _, key in split], np.uint64) + np.array([_salt(lang) for lang, _ in split], np.uint64))
    sent = docs.sparkSession.sparkContext.broadcast(salted)

    def rows(language: str, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        leaves = _merged(np.concatenate(held))
        part = _groups(leaves, _salt(language), sent.value, groups)
        order = np.argsort(part, kind="stable")
        leaves, part = leaves[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*cuts[1:].tolist(), len(part)]
        runs = [(a, min(a + ROW_LEAVES, end)) for start, end in zip(cuts.tolist(), ends) for a in range(start, end, ROW_LEAVES)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([language] * len(runs), pa.string()),
                pa.array(part[[a for a, _ in runs]]),
                pa.array([b"".join(np.ascontiguousarray(leaves[name][a:b]).tobytes() for name in LEAF.names) for a, b in runs], pa.binary()),
            ],
            ["lang", "part", "leaves"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for language, texts in _by_language(batch):
                for leaves in _suffixes(texts):
                    held.setdefault(language, []).append(leaves)
                    size += len(leaves)
                    if size >= MERGED_WORDS:
                        for name, some in held.items():
                            yield from rows(name, some)
                        held, size = {}, 0
        for name, some in held.items():
            yield from rows(name, some)

    return tables.map_all(docs, run, "lang string, part long, leaves binary")


def _unpacked(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint64).reshape(4, -1)
    out = np.empty(columns.shape[1], LEAF)
    for name, column in zip(LEAF.names, columns):
        out[name] = column
    return out


def _nodes(leaves: np.ndarray, depth: int, least: int) -> np.ndarray:
    """The phrases of ``depth`` words in a merged subtree that occur ``least`` times."""
    leaves = leaves[leaves[_WORDS[depth - 1]] != 0]
    if not len(leaves):
        return leaves
    new = np.any([np.diff(leaves[name], prepend=~leaves[name][:1]) != 0 for name in _WORDS[:depth]], axis=0)
    out = leaves[new]
    out["count"] = np.add.reduceat(leaves["count"], np.flatnonzero(new))
    for name in _WORDS[depth:]:
        out[name] = 0
    return out[out["count"] >= least]


def count_phrases(rows: DataFrame, least: int) -> DataFrame:
    """lang, the keys of two or three words (``third`` is 0 for two) and the phrase's occurrences."""

    def phrases(language: str, tree: np.ndarray) -> pa.RecordBatch:
        found = np.concatenate([_nodes(tree, 2, least), _nodes(tree, 3, least)])
        columns = [pa.array(np.ascontiguousarray(found[name]).view(np.int64)) for name in LEAF.names]
        return pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), *columns], ["lang", *_WORDS, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree, held, size = None, np.zeros(0, LEAF), [], 0
        for batch in batches:
            for group in zip(*(column.to_pylist() for column in batch.columns)):
                if group[:2] != now:
                    if now:
                        yield phrases(now[0], _merged(np.concatenate([tree, *held])))
                    now, tree, held, size = group[:2], np.zeros(0, LEAF), [], 0
                held.append(_unpacked(group[2]))
                size += len(held[-1])
                # Merging when as much again has come keeps the work in proportion.
                if size > max(len(tree), GROUP_SUFFIXES):
                    tree, held, size = _merged(np.concatenate([tree, *held])), [], 0
        if now:
            yield phrases(now[0], _merged(np.concatenate([tree, *held])))

    grouped = rows.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return tables.map_all(grouped, run, f"lang string, {', '.join(f'{name} long' for name in _WORDS)}, n long")


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole² / (left * right)) in exact decimal arithmetic."""
    wide = "decimal(19,0)"
    product = whole.cast(wide) * whole.cast(wide) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", product, left.cast(wide) * right.cast(wide))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, covered: int = COVERED) -> DataFrame:
    """Each language's best phrases of two and three words.

    A phrase is scored at the cut that scores lowest: ``a`` counts the phrase, ``l``
    and ``r`` its parts, ``n`` all words of the language. Phrases that mostly occur
    inside a longer one are left out.
    """
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = materialise(count_words(texts), "words")
    clash = counted.groupBy("lang", "key").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > 1)
    if not clash.isEmpty():
        raise ValueError("two words have the same hash")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    every = counted.agg(F.sum("n")).first()[0] or 0
    frequent = max(GROUP_SUFFIXES // 8, every // MOST_SPLIT)
    split = [(r.lang, r.key) for r in counted.where(F.col("n") > frequent).select("lang", "key").toLocalIterator()]
    rows = suffix_rows(texts, split, 1 + every // GROUP_SUFFIXES)
    phrases = materialise(count_phrases(rows, least), "phrases")

    pairs, triples = phrases.where("third = 0"), phrases.where("third <> 0")
    longer = triples.select("lang", "first", "second", "n").unionByName(
        triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "n")
    ).groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    words = counted.where(F.col("n") >= least).select("lang", "key", "word", F.col("n").alias("alone"))

    def with_word(table: DataFrame, name: str) -> DataFrame:
        renamed = words.select("lang", F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("alone").alias(f"{name}_n"))
        return table.join(renamed, ["lang", name])

    def with_pair(table: DataFrame, one: str, two: str, name: str) -> DataFrame:
        renamed = pairs.select("lang", F.col("first").alias(one), F.col("second").alias(two), F.col("n").alias(name))
        return table.join(renamed, ["lang", one, two])

    two = pairs.join(longer, ["lang", "first", "second"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True))
    )
    two = with_word(with_word(two, "first"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
        F.col("first_n").alias("l"), F.col("second_n").alias("r"),
    ).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    three = with_pair(with_pair(triples, "first", "second", "left_n"), "second", "third", "right_n")
    for name in _WORDS:
        three = with_word(three, name)
    cuts = [
        F.struct(_score(F.col("n"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
        for k, (left, right) in enumerate([(F.col("first_n"), F.col("right_n")), (F.col("left_n"), F.col("third_n"))])
    ]
    three = three.select(
        "lang", F.concat_ws(" ", *(f"{name}_word" for name in _WORDS)).alias("phrase"), F.col("n").alias("a"), F.least(*cuts).alias("cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of all documents in each language."""
    return collocations(tables.read(spark, tables_dir, "documents"))

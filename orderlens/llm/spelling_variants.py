"""Groups spelling variants: words that differ by one letter, found by k-d trees of letter counts.

A word's vector counts its letters.  One letter more or less moves it by 1, another letter in
its place by 2 (one count falls, one rises), so a word's near words of the same length lie
within 2 of it, and those one longer within 1.  A range search skips every box of the tree that
is farther away; what is left has its letters compared in order.

The words of one length can be too many for one task.  A first tree of each length, cut from a
sample of at most about ``SAMPLE`` words, deals them into cells of about ``CELL``; the sample
decides how even the cells are and nothing else.  Every word goes to its own cell, and asks in
each cell that its range touches.  In a cell a second tree is built over all of its words.

The commonest near word, if at least twice as common, is a word's form; forms lead on to the
root, never more than 62 steps away.

Defined results: null texts and null words count as none; only the named columns are read, so
other columns may have any name; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Letters are counted by code point modulo this; two letters on one place only widen a search.
PLACES = 64
SAMPLE = 200_000
CELL = 16_384
LEAF = 32
# Comparisons made at a time.
BLOCK = 1 << 22


def words_of(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, ``word``) for every run of letters, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    return (docs.select(key, F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def _characters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def letter_counts(characters: np.ndarray) -> np.ndarray:
    at = np.arange(len(characters))[:, None] * PLACES + characters % PLACES
    counts = np.bincount(at.ravel(), minlength=len(characters) * PLACES).reshape(-1, PLACES)
    return counts.astype(np.int8 if characters.shape[1] < 128 else np.int32)


class CountTree:
    """A k-d tree over letter counts; ``leaves`` holds the rows of each leaf.

    With ``tight`` boxes, a node's box just holds its points; otherwise the boxes of all leaves
    share out the whole space, so that every other point has one leaf as well.
    """

    def __init__(self, points: np.ndarray, size: float, tight: bool) -> None:
        self.low, self.high, self.children, self.leaves = [], [], [], []
        limit = np.iinfo(points.dtype)
        self._grow(points, np.arange(len(points)), size, tight, np.zeros(PLACES, points.dtype), np.full(PLACES, limit.max, points.dtype))

    def _grow(self, points: np.ndarray, rows: np.ndarray, size: float, tight: bool, low: np.ndarray, high: np.ndarray) -> int:
        own, node = points[rows], len(self.children)
        if tight:
            low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.children.append((-1, len(self.leaves)))
        cut = _most_even_cut(own) if len(rows) > size else None
        if cut is None:
            self.leaves.append(rows)
            return node
        place, most = cut
        below, left_high, right_low = own[:, place] <= most, high.copy(), low.copy()
        left_high[place], right_low[place] = most, most + 1
        left = self._grow(points, rows[below], size, tight, low, left_high)
        self.children[node] = (left, self._grow(points, rows[~below], size, tight, right_low, high))
        return node

    def within(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``points`` that are at most ``radius`` from its box."""
        open_ = [(0, np.arange(len(points)))]
        while open_:
            node, rows = open_.pop()
            own = points[rows]
            outside = own - np.clip(own, self.low[node], self.high[node])
            rows = rows[np.abs(outside).sum(axis=1, dtype=np.int64) <= radius]
            left, right = self.children[node]
            if len(rows) and left < 0:
                yield right, rows
            elif len(rows):
                open_ += [(left, rows), (right, rows)]


def _most_even_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The place and count that divide the points best; None if all are equal."""
    best, least = None, len(points)
    for most in range(int(points.min()), int(points.max())):
        below = (points <= most).sum(axis=0)
        uneven = np.where((below > 0) & (below < len(points)), np.abs(2 * below - len(points)), len(points))
        if uneven.min() < least:
            best, least = (int(uneven.argmin()), most), uneven.min()
    return best


def _one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one replaced letter or, in ``long``, one more."""
    if short.shape == long.shape:
        return (short != long).sum(axis=1) == 1
    length = short.shape[1]
    ahead, behind = short != long[:, :-1], short != long[:, 1:]
    same_start = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    same_end = np.where(behind.any(axis=1), behind[:, ::-1].argmax(axis=1), length)
    return same_start + same_end >= length


def near_pairs(asking: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of an asking word and a word one letter apart.

    The words of a list have one length, and ``words`` are as long as ``asking`` or one longer.
    """
    if not asking or not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    short, long = _characters(asking), _characters(words)
    ask, have = letter_counts(short), letter_counts(long)
    ask = ask.astype(have.dtype)
    radius = 2 if short.shape[1] == long.shape[1] else 1
    asking_letters, letters = (np.packbits(counts > 0, axis=1).view(np.uint64).ravel() for counts in (ask, have))
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    tree = CountTree(have, LEAF, tight=True)
    for leaf, rows in tree.within(ask, radius):
        own = tree.leaves[leaf]
        for start in range(0, len(rows), max(1, BLOCK // len(own))):
            part = rows[start:start + max(1, BLOCK // len(own))]
            # Letters that only one of the words has each add 1 to the distance.
            i, k = np.nonzero(np.bitwise_count(asking_letters[part, None] ^ letters[own]) <= radius)
            i, k = part[i], own[k]
            for at in range(0, len(i), 1 << 16):
                a, b = i[at:at + (1 << 16)], k[at:at + (1 << 16)]
                near = np.abs(ask[a] - have[b]).sum(axis=1, dtype=np.int64) <= radius
                a, b = a[near], b[near]
                near = _one_apart(short[a], long[b])
                found.append((a[near], b[near]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _first_trees(words: DataFrame) -> dict[int, CountTree]:
    """For each length of words, the tree that deals them into cells."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    samples: dict[int, list[str]] = {length: [] for length in sizes}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("length", "word").collect():
        samples[row["length"]].append(row["word"])
    return {length: CountTree(letter_counts(_characters(sample or ["-" * length])), CELL * len(sample) / sizes[length], tight=False)
            for length, sample in samples.items()}


def _dealt(words: DataFrame) -> DataFrame:
    """Each word in its own cell and, asking, in every cell with words that may be near it."""
    trees = words.sparkSession.sparkContext.broadcast(_first_trees(words))
    names = ["length", "cell", "asks", "word", "n"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                own = batch.take(pa.array(rows))
                counts = letter_counts(_characters(own.column(0).to_pylist()))
                for other, radius in ((length, 0), (length, 2), (length + 1, 1)):
                    if other in trees.value:
                        for cell, near in trees.value[other].within(counts, radius):
                            part = own.take(pa.array(near))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(near), value)) for value in (other, cell, radius > 0)] + part.columns[:2], names=names)

    return words.mapInArrow(deal, "length long, cell long, asks boolean, word string, n long")


def _near_words(table: pa.Table) -> pa.Table:
    """For the words of a cell and those that ask there: how many near words were found, and
    the commonest of them."""
    words, n, asks = table["word"].to_pylist(), table["n"].to_numpy(), table["asks"].to_numpy()
    lengths, length = np.array([len(word) for word in words]), table["length"][0].as_py()
    own = np.flatnonzero(~asks)
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    for asking in (np.flatnonzero(asks & (lengths == length)), np.flatnonzero(lengths < length)):
        a, b = near_pairs([words[i] for i in asking], [words[i] for i in own])
        a, b = asking[a], own[b]
        # Words of one length ask for each other; a longer word learns of shorter ones here.
        pairs += [(a, b), (b, a)] if len(a) and lengths[a[0]] < length else [(a, b)]
    word, near = map(np.concatenate, zip(*pairs))
    alphabetic = np.empty(len(words), dtype=np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((alphabetic[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    counts = np.diff(first, append=len(word))
    return pa.table({"word": table["word"].take(pa.array(word[first])), "n_near": pa.array(counts, pa.int64()),
                     "near": table["word"].take(pa.array(near[first])), "near_n": pa.array(n[near[first]], pa.int64())})


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) from (``word``, ``form``), the way doubling in each step."""
    found = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = materialize(found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Per distinct word of at least ``min_length`` letters and ``min_count`` rows: ``word``,
    ``n``, ``n_near``, ``form`` (its commonest near word, ties in code-point order, if at least
    ``times`` as common), ``form_n`` and ``root``."""
    counted = materialize(words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
                          .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
                          .withColumn("length", F.length("word").cast("long")), "words")
    found = _dealt(counted).groupBy("length", "cell").applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    formed = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))

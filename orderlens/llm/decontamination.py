"""Benchmark decontamination with a generalised suffix automaton of the test items.

All items share one automaton.  A document's words stream through it once while the length
of the longest match ending at each word is tracked.  Wherever that length reaches
``window`` words, the last ``window`` words copy part of an item; an item shorter than a
window counts where the whole of it occurs.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower
case.  Defined results: null and empty texts have no words and are never contaminated; items
that are null or have no words are left out; equal items are all reported; an empty benchmark
hits nothing; rows that repeat a document id count as one document; only the named columns are
read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Words of benchmark text in one automaton: about 100 MB in a task.  A longer benchmark is
# matched in several passes, each with an automaton of this size at most.
WORDS_PER_PASS = 200_000

_SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; every byte of a character beyond ASCII is above 127, so the
    text can be split as UTF-8."""
    return text.encode().translate(_SEPARATORS).split() if text else []


class SuffixAutomaton:
    """Recognises every run of consecutive words of a set of items."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        # Items whose window, or whose whole short text, is the longest run of a state that
        # is no longer than the window.  Filled by ``finish``.
        self.windows: dict[int, list[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs through ``state`` then ``word`` a state of their own."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:  # known from an earlier item
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                target = self.next[state][word]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
            last = new

    def finish(self, items: list[list[bytes]]) -> None:
        """Record which items own each window, once all of them are added."""
        for item, words in enumerate(items):
            size = min(self.window, len(words))
            for state, matched in self.matches(words):
                if matched >= size:
                    state = self.suffix(state, size)
                    if size == self.window:
                        owners = self.windows.setdefault(state, [])
                        if not owners or owners[-1] != item:
                            owners.append(item)
                    elif (size, item) not in self.short.setdefault(state, []):
                        self.short[state].append((size, item))

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest match that ends with it."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is None:
                yield 0, 0
            else:
                state, matched = target, matched + 1
                yield state, matched

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of ``words`` inside any occurrence of a window, and the items they match."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()

        def mark(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        shortest = min((size for sizes in self.short.values() for size, _ in sizes), default=self.window)
        for end, (state, matched) in enumerate(self.matches(words), 1):
            if matched < shortest:
                continue
            if matched >= self.window:
                mark(end - self.window, end)
                found.update(self.windows[self.suffix(state, self.window)])
            if self.short:
                while state:
                    for size, item in self.short.get(state, ()):
                        if size <= matched:
                            mark(end - size, end)
                            found.add(item)
                    state = self.link[state]
        return spans, found


def _passes(items: DataFrame, text: str, key: str, words_per_pass: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark in blocks of a bounded number of words, one block in memory at a time."""
    block, size = [], 0
    for row in items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).toLocalIterator():
        words = words_of(row["text"])
        if words and row["item"] is not None:
            if block and size + len(words) > words_per_pass:
                yield block
                block, size = [], 0
            block.append((row["item"], words))
            size += len(words)
    yield block


def _matcher(docs: DataFrame, block: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    automaton = SuffixAutomaton(window)
    for _, words in block:
        automaton.add(words)
    automaton.finish([words for _, words in block])
    shared = docs.sparkSession.sparkContext.broadcast((vars(automaton), [item for item, _ in block]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, names = shared.value
        local = SuffixAutomaton(window)
        vars(local).update(state)
        for batch in batches:
            sizes, spans, items = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                marked, found = local.hits(words)
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in marked])
                items.append([names[i] for i in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))],
                names=["key", "n_words", "spans", "items"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(match, f"key {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                  item_text: str = "text", item_key: str = "item_id", window: int = WINDOW,
                  words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Per document: ``key``, ``n_words``, the hit ``spans`` (word positions, end exclusive,
    disjoint, in order), ``n_hit`` words inside them and the matched ``items``."""
    narrow, found = docs.select(key, text), None
    for block in _passes(items, item_text, item_key, words_per_pass):
        part = _matcher(narrow, block, window)
        found = part if found is None else found.union(part)
    merged = found.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # Spans of different passes may overlap: join those that touch.
    spans = F.expr("""aggregate(spans, cast(array() as array<struct<start:long,end:long>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))""")
    return (merged.withColumn("spans", spans)
            .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"))
            .select(F.col("key").alias(key), "n_words", "n_hit", "spans", "items"))


def is_contaminated(min_share: int = 20) -> Column:
    """True where at least one word in ``min_share`` is hit (1 in 20: 5 per cent)."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without its contaminated rows; all other rows and all columns as they are."""
    key = options.get("key", "doc_id")
    return docs.join(find_overlaps(docs, items, **options).where(is_contaminated()).select(key), key, "left_anti")

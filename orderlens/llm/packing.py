"""Packs token sequences of fixed capacity, shortest pack first, over the length histogram.

Documents are tokenized and cut at multiples of the capacity.  Only the histogram of piece
lengths, at most one row per token of capacity, reaches the driver.  There, lengths are
placed longest first, each into the shortest pack that exists; whole runs of equal packs are
filled at once, so the work depends on the number of lengths and not of pieces.  The result
is a list of slots: the pieces of one length with ranks a to b go to sequences c to d at one
offset.  Pieces are then numbered within their length and look up their slot by that rank.

Defined results: null and empty texts are documents of the closing id alone; equal documents
are packed one by one; an empty table gives no pieces; only the named columns are read, so
other columns may have any name.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.storage import materialize

CAPACITY = 4096
CACHED_WORDS = 800_000


# Words of ASCII and accented Latin characters are lower-cased and cut here and merged by
# tiktoken with the same vocabulary, in a quarter of the time.  The parts are those of the
# tokenizer's split pattern; each ends with a zero byte, which stands for the end of a word.
_LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]*")
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^ a-z0-9ß-öø-ſ]+")
WORD_END = "</w>"


def _merge_ranks(definition: str) -> dict[bytes, int]:
    """The vocabulary as bytes.  In byte-level vocabularies a printable character stands for
    its own byte, and the characters from 256 on for the other bytes in turn."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    parsed = json.loads(definition)
    special = {token["id"] for token in parsed["added_tokens"]}
    return {bytes(map(byte.__getitem__, token.removesuffix(WORD_END))) + b"\0" * token.endswith(WORD_END): i
            for token, i in parsed["model"]["vocab"].items() if i not in special}


class WordTokenizer:
    """Encodes texts word by word and remembers words.

    Exact for byte-level BPE tokenizers with word ends that fold case, drop white space and
    number their tokens in the order of their merges.  Ids are held as little-endian unsigned
    32-bit integers.
    """

    def __init__(self, definition: str, known: dict[str, bytes]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=_merge_ranks(definition),
                                       special_tokens={}).encode_ordinary
        self.between = self.merge("\n\0")[0]  # no word holds a line break
        self.known = known

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        latin = []
        for word in words:
            if "<|" in word or not _LATIN_WORD.fullmatch(word):  # special tokens and other scripts
                self.known[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            else:
                latin.append(word)
        if latin:
            parts = _LATIN_PARTS.sub("\\g<0>\0", " ".join(latin).lower() + " ")
            ids, start = np.array(self.merge(parts.replace(" ", "\n\0")), dtype="<u4"), 0
            data = ids.tobytes()
            for word, end in zip(latin, np.flatnonzero(ids == self.between).tolist()):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        known = self.known
        for text in texts:
            words = text.replace("\n", " ").split(" ") if text else []
            if len(known) > CACHED_WORDS:
                known.clear()
            unseen = {word for word in words if word not in known}
            if unseen:
                self.learn(list(unseen))
            yield b"".join(map(known.__getitem__, words))


def pieces_of(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id",
              capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and cut.  ``part`` and ``nth`` number the pieces of one length in one task.

    ``tokenizer`` is the JSON definition itself, which travels to the tasks.
    """
    # The words that a worker has seen stay with its copy, for its next tasks.
    shared, end = docs.sparkSession.sparkContext.broadcast((tokenizer, {})), int(end_id).to_bytes(4, "little")
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["start", "length", "ids_crc32", "doc_tokens", "part", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, part = WordTokenizer(*shared.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            source, rows = [], []
            for i, ids in enumerate(words.encode(x.as_py() for x in batch.column(1))):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length]))
                    source.append(i)
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source)), *map(pa.array, zip(*rows), kinds)], names=["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text)
            .mapInArrow(cut, f"key {kind}, start long, length int, ids_crc32 long, doc_tokens long, part int, nth long"))


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Slots (length, first rank, first sequence, offset) for ``histogram`` {length: pieces}.

    A slot holds for all ranks up to the next slot of its length: rank + 1 goes to the next
    sequence.
    """
    packs: list[tuple[int, int, int]] = []  # (tokens, first sequence, number of sequences), shortest on top
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                tokens, first, count = heapq.heappop(packs)
                if count > left:
                    heapq.heappush(packs, (tokens, first + left, count - left))
                    count = left
            else:
                tokens, first, count = 0, sequences, left
                sequences += left
            slots.append((length, rank, first, tokens))
            heapq.heappush(packs, (tokens + length, first, count))
            rank, left = rank + count, left - count
    return slots


def pack(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id",
         capacity: int = CAPACITY) -> DataFrame:
    """Per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` within that sequence."""
    pieces = materialize(pieces_of(docs, tokenizer, end_id, text, key, capacity), "pieces")
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    slots = np.array(sorted(pack_lengths(histogram, capacity)), dtype=np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    # Rank within a length = pieces of that length in earlier parts + number within the part.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), ["length", "part"])
              .select("key", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                      (F.col("before") + F.col("nth")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        order = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = table[np.searchsorted(order, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[key].dataType.simpleString()
    return (ranked.mapInArrow(place, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long").withColumnRenamed("key", key))

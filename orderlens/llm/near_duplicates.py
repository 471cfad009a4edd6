"""Near-duplicate documents by MinHash signatures with sequential Bayesian verification.

1. Every document becomes its set of distinct word shingles.  Documents with equal sets form
   one class, so thousands of copies cost no more than one document from here on.
2. Signatures are cut into bands.  Classes that share a band are candidates; chains of
   shared bands tie candidates into groups.
3. Within a group, signatures are compared a batch of hashes at a time.  A pair is given up
   as soon as the posterior probability that it is similar enough falls under the chosen
   miss probability.  Every pair that survives is confirmed on the full shingle sets.
4. Confirmed links give connected components, each named by its smallest document id.

A group larger than ``CELL`` documents is split into blocks, and each pair of blocks is
compared in a task of its own.  Each comparison returns at most one link per document,
which is enough to join all that belong together.

Words are runs of characters between ASCII white space, with A-Z in lower case.  Defined
results: a document with fewer words than a shingle has one shingle, the whole sequence; one
without words or text has an empty set and is linked with nothing; rows that repeat an id are
copies of each other; only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import materialize

HASHES = 192
BATCH = 32
CELL = 2_000
MARKS = 1 << 26
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, with well mixed bits: 2**64 over the golden ratio


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate: an intersection of at least ``percent`` per cent of
    the union of the two sets of ``shingle``-word runs.  ``miss`` is the chosen probability
    of losing a pair that is exactly that similar, for banding and for verification each."""

    shingle: int = 5
    percent: int = 80
    miss: float = 1e-4

    @cached_property
    def rows(self) -> int:
        """Hashes per band: as many as keep the chance of sharing no band under ``miss``."""
        return max(r for r in range(1, HASHES) if r == 1 or (1 - (self.percent / 100) ** r) ** (HASHES // r) <= self.miss)

    @cached_property
    def least_matches(self) -> list[int]:
        """After each batch, the fewest equal hashes that keep a pair in play.

        With a uniform prior, a pair with m of n hashes equal has a Beta(m + 1, n - m + 1)
        posterior; its upper tail at the threshold is a binomial sum.
        """
        t, bounds = self.percent / 100, []
        for n in range(BATCH, HASHES + 1, BATCH):
            terms = [math.comb(n + 1, k) * t ** k * (1 - t) ** (n + 1 - k) for k in range(n + 2)]
            bounds.append(next(m for m in range(n + 1) if sum(terms[:m + 1]) >= self.miss))
        return bounds

    def words(self, text: str | None) -> list[bytes]:
        return text.encode().lower().split() if text else []

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct 64-bit hashes of a text's shingles."""
        words = self.words(text)
        if not words:
            return np.empty(0, dtype=np.uint64)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle, len(words))
        runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            runs = runs * SPREAD + hashes[i:i + len(runs)]
        runs = (runs ^ (runs >> np.uint64(32))) * SPREAD
        return np.unique(runs ^ (runs >> np.uint64(32)))

    @cached_property
    def multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng(7)
        return (random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
                random.integers(0, 2**63, HASHES, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each of ``HASHES`` hash functions over a set."""
        by, plus = self.multipliers
        least = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
        space = np.empty((min(len(shingles), 256), HASHES), dtype=np.uint64)  # fits a core's cache
        for start in range(0, len(shingles), 256):
            part = shingles[start:start + 256, None]
            values = np.multiply(part, by, out=space[:len(part)])
            values += plus
            np.minimum(least, values.min(axis=0), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)


def _fingerprints(docs: DataFrame, similar: Similarity) -> DataFrame:
    """Per document: id, set size, digest of the set (null if empty) and band hashes."""
    rows = similar.rows

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                found = similar.shingles(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                least = similar.signature(found)
                bands.append([xxhash.xxh3_64_intdigest(least[i * rows:(i + 1) * rows].tobytes(), seed=i) - 2**63
                              for i in range(HASHES // rows)] if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "bands"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, n_shingles long, digest binary, bands array<long>")


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id is not among ``members``, before any shuffle.

    The ids mark hashed places of a bitmap of ``MARKS`` bits, 8 MB however many there are."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    page, bit = F.floor(place / 32_768), place % 32_768  # the functions' own page size
    pages = members.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    return (docs.withColumns({"page": page, "bit": bit}).join(F.broadcast(pages), "page")
            .where("getbit(cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as bigint), cast(bit % 8 as int)) = 1")
            .select(*docs.columns))


def _compressed(docs: DataFrame) -> DataFrame:
    """Texts as they cross the shuffle to the groups that need them."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [None if x.as_py() is None else packer.compress(x.as_py().encode()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "text"])

    return docs.mapInArrow(compress, "id long, text binary")


def _linked(similar: Similarity, ids: np.ndarray, texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """For each document of a cell that has a near duplicate there, a link to the smallest
    id that chains of near duplicates reach from it."""
    sets = [similar.shingles(text) for text in texts]
    signatures = np.stack([similar.signature(s) for s in sets])
    open_ = np.arange(len(ids))
    while len(open_) > 1:
        reached, frontier, open_ = [open_[0]], [open_[0]], open_[1:]
        while frontier and len(open_):
            pivot = frontier.pop()
            near, matches = open_, np.zeros(len(open_), dtype=np.int64)
            for i, least in enumerate(similar.least_matches):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (signatures[near, part] == signatures[pivot, part]).sum(axis=1)
                near, matches = near[matches >= least], matches[matches >= least]
            confirmed = []
            for other in near:
                common = len(np.intersect1d(sets[pivot], sets[other], assume_unique=True))
                if 100 * common >= similar.percent * (len(sets[pivot]) + len(sets[other]) - common):
                    confirmed.append(other)
            reached += confirmed
            frontier += confirmed
            open_ = np.setdiff1d(open_, confirmed, assume_unique=True)
        first = ids[reached].min()
        yield from ((int(ids[i]), int(first)) for i in reached if ids[i] != first)


def _compare(groups: DataFrame, similar: Similarity) -> DataFrame:
    """Links between near duplicates of each group, from rows (group, blocks, id, compressed text)."""
    block = F.pmod(F.xxhash64("id"), "blocks")
    cells = groups.select("group", "id", "text", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("a"), F.greatest(block, other).alias("b")))).alias("cell"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = map(zstandard.ZstdDecompressor().decompress, pdf["text"])
        links = _linked(similar, pdf["id"].to_numpy(), [text.decode() for text in texts])
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return (cells.select("group", F.col("cell.a").alias("a"), F.col("cell.b").alias("b"), "id", "text")
            .groupBy("group", "a", "b").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, similar: Similarity = Similarity(), text: str = "text", key: str = "doc_id",
                    cell: int = CELL) -> DataFrame:
    """Per document: ``key`` (an integer), ``n_shingles``, ``component_id`` (the smallest id
    that links reach, its own included) and ``kept`` (true for that document alone)."""
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = materialize(_fingerprints(narrow, similar), "fingerprints")
    classes = materialize(prints.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands")), "classes")

    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = connected_components(bands.join(shared, "band").select("id", "first"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / cell).alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "blocks")
    # One text of each id, should rows repeat it.
    texts = _compressed(_likely_members(narrow, members)).join(members, "id").dropDuplicates(["id"])
    found = connected_components(_compare(texts, similar)).withColumnRenamed("node", "id")

    named = (classes.join(found, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component")))
    return (prints.join(named, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def keep_one_of_each(docs: DataFrame, similar: Similarity = Similarity(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns as they are."""
    copies = near_duplicates(docs, similar, text, key).where("not kept").select(key)
    return docs.join(copies, key, "left_anti")

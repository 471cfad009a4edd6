"""Language identification that scores whole words first and backs off to shorter and
shorter character n-grams for words it has never seen.

A word that the training texts contain adds its log frequency in each language.  An unseen
word is padded with blanks and cut into character n-grams, longest first; the first length
at which any n-gram is known scores the word with the mean of its known n-grams.  The
language with the highest total wins and its posterior probability is the score.

Defined results: a text that is null or has no letter is ``und`` with score 0, as is every
text when the training rows are empty; ties go to the language that sorts first; repeated
rows are scored alike; only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

UNDETERMINED = "und"
LETTER_RUNS = re.compile(r"[^\W\d_]+")
NGRAM_LENGTHS = (4, 3, 2, 1)
# A doubtful text is one whose best language is less likely than all others together.
MIN_SCORE = 0.5


@dataclass
class LanguageModel:
    """Log frequencies per language: one matrix row for each known word and n-gram."""

    languages: list[str]
    words: dict[str, int] = field(default_factory=dict)
    ngrams: dict[str, int] = field(default_factory=dict)
    log_frequency: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def unseen(self, word: str) -> np.ndarray:
        """Score a word outside the vocabulary by its longest known n-grams."""
        padded = f" {word} "
        for n in NGRAM_LENGTHS:
            rows = [self.ngrams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in self.ngrams]
            if rows:
                return self.log_frequency[rows].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None, cache: dict[str, np.ndarray]) -> tuple[str, float]:
        words = LETTER_RUNS.findall(text.lower()) if text else []
        if not self.languages or not any(any(map(str.isalpha, w)) for w in words):
            return UNDETERMINED, 0.0
        rows, total = [], np.zeros(len(self.languages))
        for word in words:
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                continue
            if word not in cache:
                if len(cache) >= 200_000:  # keeps a task's memory bounded; scores do not change
                    cache.clear()
                cache[word] = self.unseen(word)
            total += cache[word]
        total += self.log_frequency[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(lang, Counter()).update(LETTER_RUNS.findall(text.lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))],
                names=["lang", "word", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          texts_per_language: int = 4_000, words_per_language: int = 50_000) -> LanguageModel:
    """Fit the model on rows with a known language.

    ``texts_per_language`` bounds the sample a language is learned from (about so many
    rows, picked by a hash of ``key``); ``words_per_language`` bounds the vocabulary, so
    that the model has a fixed largest size however large the corpus is.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.xxhash64(F.col(key).cast("string")).alias("pick")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    sample = rows.where(F.pmod("pick", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("text", "lang")
    counted = materialize(
        sample.mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    frequent = reduce(DataFrame.union, [counted.where(F.col("lang") == k).orderBy(F.desc("n"), "word").limit(words_per_language)
                                        for k in languages])
    found: dict[str, dict[str, int]] = {k: {} for k in languages}
    for r in frequent.toLocalIterator():
        found[r["lang"]][r["word"]] = r["n"]
    return _fit(languages, {k: (found[k], totals.get(k, 0)) for k in languages})


def _fit(languages: list[str], counted: dict[str, tuple[dict[str, int], int]]) -> LanguageModel:
    """Turn word counts into smoothed log frequencies of words and of their n-grams."""
    grams: dict[str, Counter] = {k: Counter() for k in languages}
    for k, (words, _) in counted.items():
        for word, n in words.items():
            padded = f" {word} "
            for size in NGRAM_LENGTHS:
                for i in range(len(padded) - size + 1):
                    grams[k][padded[i:i + size]] += n
    gram_totals = {k: Counter() for k in languages}
    for k in languages:
        for gram, n in grams[k].items():
            gram_totals[k][len(gram)] += n
    words = sorted({w for found, _ in counted.values() for w in found})
    known = sorted({g for found in grams.values() for g in found})
    table = np.empty((len(words) + len(known), len(languages)), dtype=np.float32)
    for j, k in enumerate(languages):
        found, total = counted.get(k, ({}, 0))
        table[:len(words), j] = [math.log((found.get(w, 0) + 0.5) / (total + 1)) for w in words]
        table[len(words):, j] = [math.log((grams[k][g] + 0.5) / (gram_totals[k][len(g)] + 1)) for g in known]
    return LanguageModel(languages, {w: i for i, w in enumerate(words)},
                         {g: len(words) + i for i, g in enumerate(known)}, table)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, predicted language and its probability for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, cache = LanguageModel(**shared.value), {}
        for batch in batches:
            found = [local.predict(x.as_py(), cache) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(predict, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language is clear."""
    shared, at = docs.sparkSession.sparkContext.broadcast(vars(model)), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, cache = LanguageModel(**shared.value), {}
        for batch in batches:
            found = (local.predict(x.as_py(), cache) for x in batch.column(at))
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

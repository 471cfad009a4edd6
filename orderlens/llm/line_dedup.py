"""Drops text that repeats across documents, by a log-template tree.

Every line walks down a tree of fixed depth: first by its number of tokens, then by its
leading tokens, then by the rest of its tokens.  Numbers are variable fields everywhere.  In
a line of at least ``GENERAL`` tokens, any one third of the rest is a variable field as well:
the line reaches three leaves, each blind to another third, and two lines that differ in one
place still meet in two of them.  The sentences of each line walk down a tree of their own in
the same way, so that a passage is also found where it starts or ends inside a line.

A leaf that documents with different texts reach is a recurring template.  A line goes if its
template is found in at least ``min_documents`` documents.  Two documents are enough for a
passage: recurring lines, or recurring sentences, in a row that hold over ``PASSAGE`` words
together.  The document with the smallest id keeps its text of each template, as do its exact
copies; all other documents lose it.  Whole copies of a document are thus left to document
deduplication.

Everything runs as DataFrame functions.  The texts are parsed once; only hashes of leaves are
counted and joined, and counting starts before the shuffle, so that a line found in a third
of all documents is no burden.

Defined results: null texts stay null; blank lines, and lines and sentences of fewer than
``MIN_TOKENS`` tokens, go only with a passage around them and do not count towards its words; a
document whose lines all go has an empty text; rows that repeat an id count as one document;
columns keep their names whatever they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

LEADING = 3
GENERAL = 12
MIN_TOKENS = 3
PASSAGE = 50
# Bitmaps of recurring values have 16 places for each of them, so that few others are marked, up to
# this many places or 64 MB.  Beyond that more values than needed are shuffled, with the same result.
MAX_MARKS = 1 << 29

# A space after the end of a sentence.
_AFTER_SENTENCE = r""" (?<=[.!?]["')\]]{0,2} )"""
# A place in a text is the number of the line times this, plus, for a sentence, its number from 1 on.
_LINE = 1 << 32


def _leaves(tokens: Column, tree: int) -> Column:
    """Hashes of the tree leaves that a line or sentence reaches; none for one too short."""
    count = F.size(tokens)
    third = F.floor((count - LEADING) / 3).cast("int")
    leading, middle = F.slice(tokens, 1, F.lit(LEADING)), F.lit(LEADING + 1) + third
    first, second = F.slice(tokens, F.lit(LEADING + 1), third), F.slice(tokens, middle, third)
    last = F.slice(tokens, middle + third, count)
    return (F.when(count < MIN_TOKENS, F.array().cast("array<bigint>"))
            .when(count < GENERAL, F.array(F.xxhash64(F.lit(tree), count, tokens)))
            .otherwise(F.array(F.xxhash64(F.lit(tree + 1), count, leading, second, last),
                               F.xxhash64(F.lit(tree + 2), count, leading, first, last),
                               F.xxhash64(F.lit(tree + 3), count, leading, first, second))))


def _unit(text: Column, place: Column, tree: int) -> Column:
    return F.transform(F.array(F.split(F.trim(text), " ")), lambda tokens: F.struct(
        place.alias("place"), F.size(tokens).alias("words"), _leaves(tokens, tree).alias("leaves")))[0]


def _masked_lines(text: Column) -> Column:
    """The lines of a text, numbers as 0 and runs of spaces as one."""
    return F.split(F.regexp_replace(F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, "  +", " ")).otherwise(text),
                                    "[0-9]+", "0"), "\n")


def _units(lines: Column) -> Column:
    """Place, number of words and leaves of each line, then of each sentence, without those too
    short for the tree."""
    whole = F.transform(lines, lambda line, i: _unit(line, i * F.lit(_LINE), 0))
    sentences = F.transform(lines, lambda line, i: F.transform(
        F.split(line, _AFTER_SENTENCE), lambda sentence, j: _unit(sentence, i * F.lit(_LINE) + j + 1, 4)))
    return F.filter(F.concat(whole, F.flatten(sentences)), lambda unit: F.size(unit["leaves"]) > 0)


def recurring_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", min_documents: int = 3) -> DataFrame:
    """(``id``, ``spans``): the first and last places of what each document repeats."""
    lines = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.xxhash64(text).alias("content"), _masked_lines(F.col(text)).alias("lines"))
    parsed = materialize(lines.select("id", "content", _units(F.col("lines")).alias("units")), "parsed-lines")
    recurring = materialize(parsed.select("id", F.explode(F.array_distinct(F.flatten("units.leaves"))).alias("leaf"))
                            .groupBy("leaf").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
                            .where(F.col("documents") >= min(2, min_documents)), "recurring-leaves")
    contents = parsed.select(F.col("id").alias("first"), F.col("content").alias("first_content")).dropDuplicates(["first"])
    templates = recurring.join(contents, "first").select("leaf", "documents", "first_content")
    units = parsed.select("id", "content", F.posexplode("units").alias("rank", "unit"))
    leaves = units.select("id", "content", "rank", "unit.words", "unit.place", F.explode("unit.leaves").alias("leaf"))
    is_line = F.col("place") % _LINE == 0
    # Most leaves are found once and need not meet the templates.
    found = (_marked(leaves, F.col("leaf"), recurring.select("leaf")).where("marked").join(templates, "leaf")
             .where("content <> first_content")
             .select("id", is_line.alias("is_line"), "rank", "place", "words",
                     (is_line & (F.col("documents") >= min_documents)).alias("common"))
             .repartition("id").groupBy("id", "is_line", "rank", "place", "words").agg(F.max("common").alias("common")))
    # Units in a row have ranks in a row, so their ranks are equally far from their row numbers.
    row = F.row_number().over(Window.partitionBy("id", "is_line").orderBy("rank"))
    end = F.col("place") + F.when(F.col("is_line"), F.lit(_LINE - 1)).otherwise(0)
    span = F.struct(F.col("place").alias("start"), end.alias("end"))
    return (found.withColumn("run", F.col("rank") - row).groupBy("id", "is_line", "run")
            .agg(F.sum("words").alias("words"), F.struct(F.min("place").alias("start"), F.max(end).alias("end")).alias("passage"),
                 F.collect_list(F.when(F.col("common"), span)).alias("lines"))
            .select("id", F.when(F.col("words") > PASSAGE, F.array("passage")).otherwise(F.col("lines")).alias("spans"))
            .where(F.size("spans") > 0).groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _without(text: Column, spans: Column) -> Column:
    """What is left of each line of ``text``, null where nothing is, and whether it was cut."""
    def left(line: Column, i: Column) -> Column:
        start = i * F.lit(_LINE)
        near = F.filter(spans, lambda span: (span["start"] < start + _LINE) & (span["end"] >= start))
        kept = F.filter(F.split(line, _AFTER_SENTENCE), lambda _, j: ~F.exists(
            near, lambda span: (start + j + 1).between(span["start"], span["end"])))
        rest = F.transform(F.array(kept), lambda kept: F.when(F.size(kept) > 0, F.array_join(kept, " ")))[0]
        return F.when(F.size(near) == 0, F.struct(line.alias("text"), F.lit(False).alias("cut"))).otherwise(
            F.transform(F.array(rest), lambda rest: F.struct(rest.alias("text"), (~rest.eqNullSafe(line)).alias("cut")))[0])

    return F.transform(F.split(text, "\n"), left)


def _marked(rows: DataFrame, value: Column, among: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true where ``value`` is in ``among``, a stored table of
    one column, and for a few others."""
    marks = min(MAX_MARKS, max(1 << 20, 1 << (16 * among.count()).bit_length()))

    def page_and_bit(value: Column) -> tuple[Column, Column]:
        place = F.pmod(F.xxhash64(value), F.lit(marks))
        return F.floor(place / 32_768).alias("page"), (place % 32_768).alias("bit")  # the functions' own page size

    pages = among.select(*page_and_bit(F.col(among.columns[0]))).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    marked = "getbit(cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as bigint), cast(bit % 8 as int)) = 1"
    return (rows.select("*", *page_and_bit(value)).join(F.broadcast(pages), "page", "left")
            .select(*rows.columns, F.coalesce(F.expr(marked), F.lit(False)).alias("marked")))


def drop_recurring_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_documents: int = 3,
                         count_as: str | None = None) -> DataFrame:
    """``docs`` with recurring lines and passages cut from ``text``; rows and other columns stay.

    ``count_as`` names a column to add with the number of lines cut from each document, in
    whole or in part.
    """
    found = materialize(recurring_spans(docs, text, key, min_documents), "recurring-spans")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    marked = _marked(whole, F.col(f"doc.`{key}`"), found.select("id"))  # only texts to cut have to meet their spans
    body = F.col(f"doc.`{text}`")
    # Stored spans take some 25 times their size in memory, so the size of their files must not decide on a broadcast.
    cut = (marked.where("marked").join(found.hint("merge"), F.col(f"doc.`{key}`") == F.col("id"), "left")
           .select("doc", F.when(F.col("spans").isNotNull(), _without(body, F.col("spans"))).alias("lines")))

    def result(rows: DataFrame, new_text: Column, lines_cut: Column) -> DataFrame:
        columns = [(new_text if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
        return rows.select(*columns, *([lines_cut.cast("int").alias(count_as)] if count_as else []))

    lines = F.col("lines")
    return result(cut, F.when(lines.isNull(), body).otherwise(F.array_join(lines["text"], "\n")),
                  F.when(lines.isNull(), 0).otherwise(F.size(F.filter(lines, lambda line: line["cut"])))).union(
        result(marked.where("not marked"), body, F.lit(0)))

"""Formats conversations with typed content parts into one training string each.

A turn is a list of parts: text, image, audio or document.  A visitor walks the parts in order.
Text is copied; any other part leaves a placeholder, a reference to its attachment and the
number of tokens that the placeholder will take up once a model expands it.

The template marks each turn as ``<s>[INST]role[/INST]content</s>``.  Control strings that
occur in roles or texts get a backslash after their first character, which ``unescape`` takes
out again, so any text can be read back and none can end its turn.  The loss mask covers the
content of assistant turns.

Everything runs as DataFrame functions.  Defined results: a null role, text or list of parts
is empty; turns are ordered by number, then role, then content, nulls first; repeated turns
all count; a part of an unknown type is left out; only the named columns are read, so other
columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, CONTENT, CLOSE = "<s>[INST]", "[/INST]", "</s>"
# Tokens that one attachment takes up unless its part says so itself.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}
# A control string is an opening character and one of these; escapes already in a text count
# as part of it and gain one more.
_CONTROL = r"([<\[])(\\*)(?=/?s>|/?INST\]|\|(?:" + "|".join(EXPANDED_TOKENS) + r")\|>)"
PART = "struct<type:string,text:string,uri:string,tokens:long>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2")


def text_part(text: Column) -> Column:
    """A list of parts that holds just ``text``."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(f"array<{PART}>")


def visit_parts(parts: Column) -> Column:
    """Flatten typed parts: ``content`` with placeholders, and ``attachments`` in order."""
    def flat(part: Column) -> Column:
        return (F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
                .when(part["type"].isin(*EXPANDED_TOKENS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(""))

    usual = F.create_map(*[F.lit(x) for pair in EXPANDED_TOKENS.items() for x in pair])
    attachments = F.transform(F.filter(parts, lambda p: p["type"].isin(*EXPANDED_TOKENS)), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"), F.coalesce(p["tokens"], usual[p["type"]].cast("long")).alias("tokens")))
    return F.struct(F.coalesce(F.array_join(F.transform(parts, flat), ""), F.lit("")).alias("content"),
                    F.coalesce(attachments, F.array().cast("array<struct<type:string,uri:string,tokens:long>>")).alias("attachments"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: ``formatted``; ``loss_spans`` (code points, end exclusive);
    ``attachments`` in the order of their placeholders; ``expanded_tokens``, their sum."""
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        visit_parts(F.col(parts).cast(f"array<{PART}>")).alias("flat"))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CONTENT))
    order = Window.partitionBy("id").orderBy("turn", "role", "flat.content")
    placed = (rows.withColumn("marked", F.concat(head, F.col("flat.content"), F.lit(CLOSE)))
              .withColumn("nth", F.row_number().over(order))
              .withColumn("end", F.sum(F.length("marked").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("end", F.col("end") - len(CLOSE)))
    span = F.struct((F.col("end") - F.length("flat.content")).alias("start"), F.col("end").alias("end"))
    joined = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "nth", "marked", "flat.attachments", F.when(F.col("role") == TRAINED_ROLE, span).alias("span")))).alias("turns"))
    return joined.select(
        F.col("id").alias(conversation), F.array_join("turns.marked", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        F.aggregate(F.flatten("turns.attachments"), F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) of each turn, read back from a formatted conversation.

    Placeholders stay in the text as they are."""
    marked = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    head = F.lit(len(OPEN) + 1)
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, CONTENT, 1), head, F.length(t))).alias("role"),
        unescape(F.substring(t, F.instr(t, CONTENT) + len(CONTENT), F.length(t))).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, control strings as they were written."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")

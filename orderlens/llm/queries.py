"""Ready-made jobs over a folder of tables: each reads its whole table and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (chat_format, decontamination, language_id, line_dedup, main_text, near_duplicates, nearest_vectors,
                           packing, personal_data, piece_tokens, warc_bundles, whitening)
from orderlens.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words it shares with benchmark items and whether that is too many."""
    found = decontamination.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"), "spans")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC bundles and report each record as read back."""
    folder = work_path(spark, "warc")
    records = warc_bundles.read_records(warc_bundles.write_bundles(_table(spark, root, "pages"), folder), folder)
    return records.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and report what the training strings hold."""
    parts = turns.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    formatted = chat_format.format_conversations(parts, parts="parts").withColumns({
        "turns": chat_format.read_turns(F.col("formatted")),
        "trained": chat_format.trained_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                            F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; ``tokenizers`` is the vocabulary folder."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(_table(spark, root, "documents"), file.read(), end_id=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with tag scores learned from pages that mark theirs."""
    pages = _table(spark, root, "pages")
    return main_text.extract_main_text(pages, main_text.learn_tag_scores(pages))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest_vectors.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind of what patterns find, and all spans."""
    docs = _table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.KINDS]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(personal_data.KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _training_rows(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents; the rest stay unseen, to measure accuracy on."""
    return docs.where(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learned from the documents not held out."""
    docs = _table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train(_training_rows(docs)))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with lines that recur across documents cut, and how many were."""
    return line_dedup.drop_recurring_lines(_table(spark, root, "documents"), count_as="n_lines_cut")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), near_duplicates.Similarity(shingle=3, percent=85))


def piece_encodings(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents in SentencePiece ids and decode them; ``tokenizers`` is the vocabulary folder."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = piece_tokens.decode(piece_tokens.encode(_table(spark, root, "documents").select("doc_id", "text"), model).drop("text"), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their 32 leading components, each with unit variance."""
    vectors = _table(spark, root, "embeddings")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model)
    error = whitening.identity_error(found, model)
    explained = F.array(*map(F.lit, model.explained.tolist() if model else [])).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                    "value.whitened", "value.explained", F.lit(error).alias("identity_error")))

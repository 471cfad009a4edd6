"""Encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderlens.llm import piece_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


ODD_TEXTS = [None, "", " ", "  two  spaces  ", "▁ marks ▁▁", "line\nbreaks\r\n\n\t", "naïve 漢字 🙂 \x00 ﬁ", "<s> </s> <unk> <0x0A>",
             " " * 100 + "x" + " " * 47, "=" * 500, "ab" * 40_000, "word " * 20_000]
ALPHABETS = ["ab ", "aeinrst ", " =-_*\n", "abcdefghijklmnopqrstuvwxyzABC019._-/ éß漢字\n\t▁🙂"]


def test_ids_and_texts_equal_the_library(documents, model):
    random_ = random.Random(3)
    texts = ODD_TEXTS + ["".join(random_.choice(alphabet) for _ in range(random_.randint(1, 300)))
                         for alphabet in ALPHABETS for _ in range(150)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = piece_tokens.decode(piece_tokens.encode(documents(list(enumerate(texts))), model), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == ["doc_id", "text", "id", "key", "items", "kept", "component", "ids", "decoded"]
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i].ids == ids, repr(text)[:80]
        assert rows[i].decoded == library.decode(ids), repr(text)[:80]
        assert (rows[i].text, rows[i].id) == (text, "x")


def test_any_ids_decode_as_in_the_library(spark, model):
    random_ = random.Random(4)
    rows = [[random_.choice([random_.randrange(262), random_.randrange(32_000)]) for _ in range(random_.randint(0, 9))] for _ in range(800)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = piece_tokens.decode(spark.createDataFrame(list(enumerate(rows)), "n int, ids array<int>"), model).collect()
    assert [r.decoded for r in sorted(found)] == [library.decode(ids) for ids in rows]


def test_no_rows_and_a_taken_name(documents, model):
    assert piece_tokens.encode(documents([]), model).collect() == []
    with pytest.raises(ValueError, match="ids"):
        piece_tokens.encode(documents([]).withColumn("ids", F.lit(1)), model)

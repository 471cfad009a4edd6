"""Whole-table jobs over documents and vectors with nulls and repeated rows."""

import hashlib
import os

import numpy as np
import sentencepiece

from orderlens.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_encodings_equal_the_library(spark, data_dir):
    root = f"{data_dir}/odd"
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = []
    for doc_id, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, queries.piece_encodings(spark, root).collect())) == sorted(expected)


def test_whitened_embeddings_have_unit_covariance(spark, data_dir):
    root = f"{data_dir}/odd"
    found = queries.whitened_embeddings(spark, root).toPandas()
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
               if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    x = np.floor(64 * np.array([vectors[i] for i in sorted(vectors)], dtype=np.float64)) + 1_000_000
    assert (found.n == len(x)).all() and found.identity_error.max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == sorted(vectors) and list(table.columns) == list(range(1, 33))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :32]
    assert np.allclose(np.abs((table.to_numpy() * expected).mean(axis=0)), 1, atol=1e-6)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.groupby("vec_id").deviation.first().to_numpy() == deviation.astype(np.int64)).all()
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:32] / values.sum(), rtol=1e-9)

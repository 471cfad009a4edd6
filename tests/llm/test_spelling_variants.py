"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from orderlens.llm import spelling_variants
from orderlens.llm.spelling_variants import group_variants, near_pairs, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, times=2):
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        found[word] = (n, len(near), best if best and counts[best] >= times * n else None)
    rows = {}
    for word, (n, n_near, form) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows[word] = (word, n, n_near, form, counts[form] if form else None, root)
    return rows


@pytest.mark.parametrize("cell", [20, 16_384])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants, "CELL", cell)
    random_ = random.Random(5)
    words = {"".join(random_.choice("abcé") for _ in range(random_.randint(5, 8))) for _ in range(400)} | {"b" * 300, "b" * 299 + "a"}
    counts = {word: random_.choice([3, 4, 6, 12, 30]) for word in sorted(words)}
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    found = group_variants(spark.createDataFrame(rows, "word string"))
    assert {r.word: tuple(r) for r in found.collect()} == expected(counts)


def test_ties_chains_and_what_is_too_rare_or_short(spark):
    # "planet" is twice "planed", which is twice "plaied"; "zlanet" and "planetz" tie for "xlanet" and so on.
    counts = {"planet": 12, "planed": 6, "plaied": 3, "rare": 9, "planes": 2, "houses": 5}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "x")] * 4
    found = {r.word: r for r in group_variants(spark.createDataFrame(rows, "word string, near string")).collect()}
    assert set(found) == {"planet", "planed", "plaied", "houses"}
    assert (found["plaied"].form, found["plaied"].root, found["plaied"].form_n) == ("planed", "planet", 6)
    assert (found["houses"].n_near, found["houses"].form, found["houses"].root) == (0, None, "houses")
    tied = [(word,) for word, n in {"mornb": 6, "morna": 6, "mornc": 3}.items() for _ in range(n)]
    assert {r.word: r.form for r in group_variants(spark.createDataFrame(tied, "word string")).collect()} == {
        "mornb": None, "morna": None, "mornc": "morna"}


def test_words_of_odd_texts(documents):
    docs = documents([(1, "Été DÉJÀ-vu x1y"), (2, None), (3, ""), (4, "12 漢字"), (5, "Long " * 30_000), (1, "Été")])
    words = Counter((r.doc_id, r.word) for r in words_of(docs).collect())
    assert words == Counter({(1, "Été"): 2, (1, "dÉjÀ"): 1, (1, "vu"): 1, (1, "x"): 1, (1, "y"): 1, (5, "long"): 30_000})
    assert group_variants(words_of(documents([]))).collect() == []


def test_near_pairs_of_no_words():
    assert [len(rows) for rows in near_pairs([], ["abcde"])] == [0, 0]

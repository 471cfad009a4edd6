"""Language identification, line and near-duplicate removal, decontamination."""

import itertools
import random

import pytest

from orderlens.llm import decontamination, language_id, line_dedup, near_duplicates
from orderlens.llm.components import connected_components

ENGLISH = ["the cat sat on the mat", "the dog and the cat", "this is the house that they built"]
GERMAN = ["der hund und die katze", "das ist das haus der familie", "die katze sitzt auf der matte"]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN] + [(None, "en"), ("no label", None)])]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_language_of_known_unseen_and_odd_texts(documents, language_model):
    docs = documents([(1, "THE cat!"), (2, "die katze"), (3, "hauser"), (4, None), (5, ""), (6, "12 ²³ --"), (7, "the " * 30_000)])
    found = {r.doc_id: r for r in language_id.identify(docs, language_model).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_identified(docs, language_model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 7}


def test_language_model_of_no_rows_knows_nothing(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = language_id.identify(documents([(1, "the cat")]), language_id.train(empty)).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def words_hit(doc, items, window):
    """Brute force: every occurrence of every window."""
    hit, matched = set(), set()
    for k, item in enumerate(items):
        size = min(window, len(item))
        for i, j in itertools.product(range(len(item) - size + 1), range(len(doc) - size + 1)):
            if size and doc[j:j + size] == item[i:i + size]:
                hit.update(range(j, j + size))
                matched.add(k)
    return len(hit), matched


def test_automaton_matches_brute_force():
    for seed in range(500):
        random_ = random.Random(seed)
        window = random_.randint(1, 4)
        items = [[b"%d" % random_.randint(0, 2) for _ in range(random_.randint(1, 9))] for _ in range(random_.randint(1, 4))]
        automaton = decontamination.SuffixAutomaton(window)
        for item in items:
            automaton.add(item)
        automaton.finish(items)
        doc = [b"%d" % random_.randint(0, 3) for _ in range(random_.randint(0, 20))]
        spans, found = automaton.hits(doc)
        assert (sum(b - a for a, b in spans), found) == words_hit(doc, items, window)


@pytest.mark.parametrize("words_per_pass", [200_000, 15])
def test_overlaps_do_not_depend_on_passes(spark, documents, words_per_pass):
    item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, None), (4, "..."), (5, item)], "item_id long, text string")
    docs = documents([(1, "a b. " + item.upper() + " c"), (2, "a short-item b"), (3, None), (4, ""), (5, "w0 w1 w2"), (6, "x " * 99 + "short item")])
    found = {r.doc_id: r for r in decontamination.find_overlaps(docs, items, words_per_pass=words_per_pass).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()} == {
        1: (17, 14, ["1", "5"]), 2: (4, 2, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (3, 0, []), 6: (101, 2, ["2"])}
    kept = decontamination.drop_contaminated(docs, items)
    assert set(kept.columns) == set(docs.columns) and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}


def test_recurring_templates_stay_in_their_first_document(documents):
    long = "this long line names user {} among many other words that never change at all"
    rows = [(i, f"own text number {'abcdef'[i]} here\nPage {i} of 9\n{long.format('pqrstu'[i])}\nEnd") for i in range(5)]
    docs = documents(rows + [(7, None), (8, ""), (9, rows[0][1]), (10, "only here")])
    cut = line_dedup.drop_recurring_lines(docs, count_as="cut")
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == [*docs.columns, "cut"]
    assert found[0].text == found[9].text == rows[0][1]  # the first document and its exact copy
    assert all((found[i].text, found[i].cut) == (f"own text number {'abcdef'[i]} here\nEnd", 2) for i in range(1, 5))
    assert (found[7].text, found[8].text, found[10].text) == (None, "", "only here")


def sentences(name, n):
    """Made-up sentences of nine words that no other name shares."""
    return [f"The {name}{'abcdefghij'[i]} of {name} met {name * 2} near {name}{i} today." for i in range(n)]


def test_two_documents_are_enough_for_a_long_passage(documents):
    passage, short = "\n".join(sentences("p", 6)), "\n".join(sentences("s", 5))
    rows = [(i, f"{a}\n{passage}\n{b}\n{short}") for i, (a, b) in enumerate([sentences("x", 2), sentences("y", 2)])]
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(rows), count_as="cut").collect()}
    assert (found[0].text, found[0].cut) == (rows[0][1], 0)
    assert (found[1].text, found[1].cut) == ("\n".join([*sentences("y", 2), short]), 6)


def test_passages_inside_longer_lines_are_cut(documents):
    passage = [*sentences("p", 3), "Oh no.", *sentences("q", 3)]
    rows = [(i, " ".join([*sentences(name, 2), *passage[:at]]) + "\n" + " ".join([*passage[at:], *sentences(name * 3, 1)]))
            for i, (name, at) in enumerate([("x", 2), ("y", 5), ("z", 3)])]
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(rows), count_as="cut").collect()}
    assert (found[0].text, found[0].cut) == (rows[0][1], 0)
    for i, name in ((1, "y"), (2, "z")):
        assert (found[i].text, found[i].cut) == (" ".join(sentences(name, 2)) + "\n" + sentences(name * 3, 1)[0], 2)


def test_texts_meet_their_cuts_without_a_broadcast(documents, capsys):
    rows = [(i, "\n".join([*sentences("xyz"[i], 2), *sentences("p", 1)])) for i in range(3)]
    cut = line_dedup.drop_recurring_lines(documents(rows))
    cut.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
    assert {r.doc_id: r.text for r in cut.collect()} == {0: rows[0][1], **{i: "\n".join(sentences("xyz"[i], 2)) for i in (1, 2)}}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, None), (130, 131), (131, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 132)}}


@pytest.mark.parametrize("cell", [2_000, 4])
def test_near_duplicates_match_brute_force(documents, cell):
    random_, similar = random.Random(5), near_duplicates.Similarity(shingle=3, percent=85)
    rows = []
    for group in range(6):
        words = [f"w{random_.randint(0, 999)}" for _ in range(150)]
        for _ in range(5):
            copy = list(words)
            for _ in range(random_.randint(0, 4)):
                copy[random_.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [None, "", " ", "one two", "ONE  two", "one"]
    sets = [frozenset(similar.shingles(text).tolist()) for text in rows]
    parent = list(range(len(rows)))
    for _ in rows:  # spread the smallest id along all true links
        for i, j in itertools.combinations(range(len(rows)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                parent[i] = parent[j] = min(parent[i], parent[j])
    found = near_duplicates.near_duplicates(documents(enumerate(rows)), similar, cell=cell).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(parent))
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_filters_accept_an_empty_table(spark, documents):
    empty = documents([])
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.keep_one_of_each(empty).count() == 0
    assert decontamination.drop_contaminated(empty, items).count() == 0
    assert line_dedup.drop_recurring_lines(empty).count() == 0

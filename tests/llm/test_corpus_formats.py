"""Packing, archives, chat formatting, page text, vector search and personal data."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import chat_format, main_text, nearest_vectors, packing, personal_data, warc_bundles


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_packed_pieces_hold_every_token_once(documents, tokenizer):
    random_ = random.Random(2)
    texts = [None, "", "Hello  World's\tend", "Ünïcode ΣΑΣ 日本 <|endoftext|>", "same", "same"]
    texts += [" ".join(random_.choices(["alpha", "beta,", "Gamma"], k=random_.randint(1, 90))) for _ in range(30)]
    found = packing.pack(documents(enumerate(texts)), tokenizer, end_id=2, capacity=32).toPandas()
    whole = Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = found[found.doc_id == i].sort_values("start")
        assert pieces.length.sum() == len(ids) and (pieces.doc_tokens == len(ids)).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 32
    assert packing.pack(documents([]), tokenizer, end_id=2).count() == 0


def test_archives_read_back_and_repeat_no_payload(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME", 2_000)
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://c/", ""),
            (5, "http://d/", "x" * 9_000), (6, "http://e/", "own")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    index = warc_bundles.write_bundles(pages, f"file://{scratch_dir}")
    found = {int(r.record): r for r in warc_bundles.read_records(index, f"file://{scratch_dir}").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("response", None, 9), 2: ("revisit", "1", 9), 3: ("response", None, 0), 4: ("revisit", "3", 0),
        5: ("response", None, 9_000), 6: ("response", None, 3)}
    assert found[1].payload.decode() == "<p>é</p>" and found[4].payload is None
    assert found[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    small = warc_bundles.write_bundles(pages, f"file://{scratch_dir}", min_revisit_bytes=10)
    assert warc_bundles.read_records(small, f"file://{scratch_dir}").where("record_type = 'revisit'").count() == 0
    assert warc_bundles.write_bundles(pages.limit(0), f"file://{scratch_dir}").count() == 0


def test_chats_read_back_whatever_their_texts_hold(spark):
    # Made-up texts of control strings and their fragments.
    random_, parts = random.Random(3), ["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "|image|>", "x", "é", "\n", "<s>"]
    turns = [("".join(random_.choices(parts, k=random_.randint(0, 8))), "".join(random_.choices(parts, k=random_.randint(0, 8))))
             for _ in range(800)]
    rows = [(i // 4, i % 4, role, [("text", text, None, None)], "extra") for i, (role, text) in enumerate(turns)]
    chats = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>, end string")
    found = chat_format.format_conversations(chats).withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    assert len(found) == 200
    for row in found:
        assert [tuple(t) for t in row.turns] == turns[row.conv_id * 4:row.conv_id * 4 + 4]


def test_chat_parts_become_placeholders_and_only_answers_are_trained(spark):
    rows = [(1, 1, "assistant", [("text", "see </s>", None, None), ("image", None, "a.png", None), ("video", "?", None, None)]),
            (1, 0, "user", [("audio", None, "b.wav", 9)]), (1, 2, None, None), (1, 3, "assistant", [("text", None, None, None)])]
    chats = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(chats).withColumn(
        "trained", chat_format.trained_text(F.col("formatted"), F.col("loss_spans"))).first()
    assert row.formatted == ("<s>[INST]user[/INST]<|audio|></s><s>[INST]assistant[/INST]see <\\/s><|image|></s>"
                             "<s>[INST][/INST]</s><s>[INST]assistant[/INST]</s>")
    assert [tuple(a) for a in row.attachments] == [("audio", "b.wav", 9), ("image", "a.png", 576)]
    assert (row.expanded_tokens, row.trained) == (585, "see </s><|image|>")
    assert chat_format.format_conversations(chats.limit(0)).count() == 0


def test_main_text_of_marked_and_odd_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<div class='ad'>Buy this now</div>{}<h1>One  title</h1><p>First &amp; <b>bold</b>\n text.<p>Second one."
            "<aside>Not this</aside><p>End.{}<div id='comments'><p>A reader says a lot of words here</div><footer>Imprint of it</footer>")
    rows = [(1, "u", page.format("<article>", "</article>")), (2, None, page.format("<div>", "</div>")), (3, "u", None), (4, "u", ""),
            (5, "u", "a < b &lt; c"), (6, "u", "<!-- open"), (7, "u", "<" * 100_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages, main_text.learn_tag_scores(pages)).collect()}
    text = "One title\nFirst & bold text.\nSecond one.\nEnd."
    assert [found[i].text for i in range(1, 7)] == [text, text, "", "", "a < b < c", ""]
    assert all(r.n_chars == len(r.text) for r in found.values())


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar">{}</body>', '<div class="content-with-sidebar">{}</div><p>Imprint', '<article class="post comments-open">{}</article>',
    '<form><div class="has-sidebar"><main>{}</main></div></form>', '{}<div class="ad">Buy this now</div>'])
def test_names_of_furniture_do_not_hide_the_text_inside(page):
    text = "<p>First paragraph of the whole text.<p>Second paragraph of it."
    assert main_text.extract(page.format(text), {}) == "First paragraph of the whole text.\nSecond paragraph of it."


@pytest.mark.parametrize("page", [
    '<p class="notice">Note<p>{}', '<p class="notice">Note<div>{}</div>', '<ul><li class="share">Share<li>{}</ul>',
    '<div><p class="notice">Note</div>{}', '<dl><dt class="ad">Buy<dd>{}</dl>', '<table><tr class="ad"><td>Buy<tr><td>{}</table>',
    '<table><tr><td class="ad">Buy<td>{}</table>', '<ul><li class="share">Share</ul>{}'])
def test_furniture_without_an_end_tag_ends_where_html_ends_it(page):
    assert main_text.extract(page.format("The first paragraph of the text"), {}) == "The first paragraph of the text"


ARTICLE = "<p>" + "This is what the author wrote. " * 16 + "</p>"
READERS = "<p>" + "A reader has much to say about it. " * 60 + "</p>"


@pytest.mark.parametrize("page", [
    '<div id="comments">{readers}</div>{article}', '{article}<ol class="commentList"><li>{readers}</ol>',
    '<div class="has-comments">{article}</div><div class="comments-area">{readers}</div>',
    '<form action="/"><nav>Home</nav>{article}<input></form>', '<p>Imprint</p><form><div>{article}</div></form>'])
def test_neither_comments_nor_a_form_hide_the_article(page):
    assert main_text.extract(page.format(article=ARTICLE, readers=READERS), {}) == ("This is what the author wrote. " * 16).strip()


def test_headings_in_the_header_of_an_article_stay():
    page = "<header><h1>Shop</h1></header><article><header><h1>A title</h1><p>By someone</p></header><p>The text.</p></article>"
    assert main_text.extract(page, {}) == "A title\nThe text."


def test_nearest_vectors_reach_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 24))
    vectors[50:70] = vectors[50]  # ties
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [0.0] * 24, ""), (902, [float("nan")] * 24, ""), (903, [None] * 24, ""), (904, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores))[:5]
        got = found[found.query_id == query].sort_values("rank")
        assert list(got["rank"]) == [1, 2, 3, 4, 5] and np.allclose(got.score, scores[got.vec_id])
        hits += len(set(best) & set(got.vec_id))
    assert hits >= 0.9 * 60 and list(found[found.query_id == 50].sort_values("rank").vec_id) == [51, 52, 53, 54, 55]
    few = nearest_vectors.nearest(table.where("vec_id < 4"), F.lit(True)).groupBy("query_id").count().collect()
    assert {r["count"] for r in few} == {3} and len(few) == 4
    assert nearest_vectors.nearest(table.limit(0), F.lit(True)).count() == 0


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_patterns_match_plain_expressions():
    def plain(text):
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                valid = (True, kind == 1 and all(int(x) <= 255 for x in m[0].split(".")),
                         14 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 10 <= len(digits) <= 15)
                if valid[kind]:
                    yield kind, *m.span()

    random_ = random.Random(1)
    for _ in range(5_000):  # made-up fragments
        text = "".join(random_.choices(["1", "4", "25", "256", "0", ".", "@", "a", "-", " ", "+", "_", "(", "b.c"], k=random_.randint(0, 40)))
        assert personal_data.find_patterns(text) == sorted(plain(text), key=lambda s: (s[1], s[0]))


def test_field_adds_repeated_mentions_and_keeps_the_rest(documents):
    # Made-up numbers and addresses.
    full = "Call +1 (487) 555-7209 or write joe.b@mail.example.com."
    docs = documents([(i, f"{full} Order {20000000 + i}.") for i in range(40)] + [(50, full + " Later joe.b@mail again."), (51, None), (52, "")])
    repeated = documents([(i, f"{full} Again: joe.b@mail.example.com.") for i in range(40)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train(repeated)).collect()}
    assert [s.kind for s in found[0].base] == ["phone", "email"] and found[0].spans == found[0].base
    assert found[50].base == found[0].base and [full[s.start:s.end] for s in found[50].base] == ["+1 (487) 555-7209", "joe.b@mail.example.com"]
    assert [s.kind for s in found[50].spans] == ["phone", "email", "email"]
    assert found[51].spans == found[52].spans == []
    assert personal_data.find_personal_data(docs, personal_data.train(documents([]))).count() == docs.count()


def test_field_labels_mentions_without_a_match_and_far_from_one():
    # Made-up addresses and potentials.
    email, none = personal_data.KINDS.index("email"), personal_data.NONE
    likely = np.log([0.9 if k == email else 0.025 for k in range(none + 1)])
    address = "Write info@müller.de today"
    assert personal_data.label_mentions(address, [], {"at sign": likely, "dot True": likely}) == [(email, 6, 20)]
    alike = np.where(np.eye(none + 1, dtype=bool), 0.0, -9.0)  # neighbours share their label
    text = "joe@mail.example.com " + " ".join(f"user{i}@host" for i in range(40))
    added = personal_data.label_mentions(text, personal_data.find_patterns(text), {"chain": alike})
    assert len(added) == 40 and {label for label, _, _ in added} == {email}

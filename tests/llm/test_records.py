"""Operators on embeddings, conversations and web pages, against plain versions on rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from vigilo.llm import chat, nearest, pages, similar_vectors
from vigilo.llm.lattice import ROOTS, nearest_points

VECTORS = "vec_id long, embedding array<float>, label int"
UNUSABLE = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (None, [1.0] * 16, 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    rows = [(k, (centres[k % 40] + 0.12 * rng.standard_normal(16)).astype("f4").tolist(), k % 3 or None) for k in range(600)]
    rows += [(600 + k, rows[7][1], rows[7][2]) for k in range(5)]  # equal vectors
    return rows


def _units(rows):
    table = np.array([r[1] for r in rows], float)
    return table / np.linalg.norm(table, axis=1)[:, None]


def test_nearest_neighbours_against_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "INDEX_BLOCK", 250)  # several blocks of both sides
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    table = spark.createDataFrame(vectors + UNUSABLE, VECTORS)
    found = {}
    for r in nearest.search(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    cosines, ids = _units(vectors) @ _units(vectors).T, np.array([r[0] for r in vectors])
    queries = [k for k, i in enumerate(ids) if i % 20 == 0]
    hits = 0
    for k in queries:
        ranks, near, scores = zip(*found[int(ids[k])])
        assert ranks == (1, 2, 3, 4, 5) and ids[k] not in near
        assert np.allclose(scores, cosines[k][np.searchsorted(ids, near)], rtol=0, atol=1e-12)
        assert list(zip(scores, near)) == sorted(zip(scores, near), key=lambda hit: (-hit[0], hit[1]))
        cosines[k, k] = -2
        hits += len(set(ids[np.argsort(-cosines[k])[:5]]) & set(near))
    assert len(found) == len(queries) and hits >= 0.95 * 5 * len(queries)
    assert nearest.search(table.limit(0), table.limit(0)).count() == 0


def test_equal_neighbours_are_ranked_by_id(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0, float(k == 9)], 1) for k in range(10)], VECTORS)
    found = nearest.search(table, table.where("vec_id = 4")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 3, 5]


def test_links_between_vectors_against_all_pairs(spark, vectors):
    table = spark.createDataFrame(vectors + UNUSABLE, VECTORS)
    found = {r["vec_id"]: r for r in similar_vectors.similar_vectors(table).collect()}
    linked = _units(vectors) @ _units(vectors).T >= 0.93
    labels = [r[2] for r in vectors]
    right = 0
    for k, row in enumerate(vectors):
        want = 0 if labels[k] is None else sum(linked[k, j] and labels[j] == labels[k] for j in range(len(vectors)) if j != k)
        assert found[row[0]]["n_links"] <= want
        right += found[row[0]]["n_links"] == want
    assert right >= 0.98 * len(vectors)
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (900, 901, 902, 903)) and None not in found


def test_nearest_lattice_points():
    x = np.random.default_rng(1).standard_normal((500, 8)) * 2
    points = nearest_points(x)
    assert len(np.unique(ROOTS, axis=0)) == 240 and np.allclose((ROOTS ** 2).sum(axis=1), 2)
    own = ((x - points) ** 2).sum(axis=1)
    assert (own[:, None] <= ((x[:, None] - points[:, None] - ROOTS) ** 2).sum(axis=2) + 1e-9).all()


def test_any_turn_reads_back():
    rng = random.Random(1)
    parts = ["[INST]", "[", "\\", "<s>", "</s>", " ", "INST]", "[/INST]", "[\\INST]", "[AS]", "a", "\n", "[/ROLE]"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))
        role = rng.choice(["user", "assistant", "system", "", " tool", text])
        rendered, start, end = chat.render_turn(role, text)
        turns = chat.parse(rendered * 2)
        assert [t[0] for t in turns] == [role] * 2 and chat.unescape(rendered[start:end]) == text


def test_chat_digests(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", None), (1, 2, "assistant", "é" * 9), (2, 0, None, "x"), (None, 0, "user", "y")]
    got = {r["conv_id"]: r for r in chat.chat_round_trip(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    trained = "</s>[INST] ok [/INST]" + "é" * 9
    whole = "user\n\nassistant\n</s>[INST] ok [/INST]\nassistant\n" + "é" * 9 + "\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"]) == (3, len(trained))
    assert got[1]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest() and got.keys() == {1, 2, None}


def test_page_texts_leave_out_what_is_not_the_article(spark):
    def page(k, more=""):
        return (f"<!doctype html><html><head><title>t{k}</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a>m{k}</a></ul></nav>"
                f"<div class='cookie-notice'>We use cookies</div><main><h1>Title &amp; {k}</h1><p>First  <b>bold</b>\nline {k}<p>Second{more}</main>"
                f"<aside>side</aside><div class=\"comments\"><p>A reader says</p></div><form>mail</form><footer>&copy;</footer></body></html>")

    rows = [(k, f"http://h.example.com/{k}", page(k)) for k in range(8)] + [(8, None, None), (9, "http://h.example.com/9", "")]
    got = {r["page_id"]: r for r in pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3]["text"] == "Title & 3\nFirst bold line 3\nSecond" and got[3]["n_chars"] == len(got[3]["text"])
    assert got[8]["text"] == got[9]["text"] == "" and len(got) == 10


def _texts(spark, bodies):
    rows = [(k, f"http://h.example.com/{k}", f"<html><body>{body}</body></html>") for k, body in enumerate(bodies)]
    found = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r["page_id"]: r["text"] for r in found.collect()}


def test_articles_in_several_parts_stay_whole(spark):
    got = _texts(spark, [f"<article><h1>Title {k}</h1><div class=intro>Short start {k}</div><div class=body>A longer rest of text {k}</div></article>"
                         for k in range(8)])
    assert got == {k: f"Title {k}\nShort start {k}\nA longer rest of text {k}" for k in range(8)}


def test_names_of_wrappers_do_not_hide_the_article():
    article = "<article class=related><h1>Title</h1><p>The text of the article</article><div class=sidebar>Other</div>"
    for before in ("<body class='has-sidebar'>", "<body><div class='layout with-sidebar'>", "<body><div id=header-fixed><main id=search>"):
        assert pages.main_text(f"<html>{before}{article}", "") == "Title\nThe text of the article"


@pytest.mark.parametrize("body, text", [
    ("<form id=aspnetForm action='/p'><div><h1>Title#</h1><p>The text#</p></div><select><option>One</select></form>", "Title#\nThe text#"),
    ("<header>Site</header><article><header><h1>Title#</h1></header><p>Text#</p></article>", "Title#\nText#"),
    ("<article><h2 id='search'>How search works#</h2><p>Text#</p><h2 id=related-work>Related work#</h2><section class='social-history'>"
     "<p>History#</p></section><div class='post-header'>Part two#</div><div class='related-posts'>More</div></article>",
     "How search works#\nText#\nRelated work#\nHistory#\nPart two#"),
    ("<article><p title=\"a > b\">Text#<p title='>'>more#<p title=\"open>and on#<p data-x=it's>its#</article>", "Text#\nmore#\nand on#\nits#"),
])
def test_article_text_is_kept_on_common_layouts(spark, body, text):
    """The mark # stands for what differs between a host's pages."""
    assert pages.main_text(f"<html><body>{body}</body></html>", "") == text
    assert _texts(spark, [body.replace("#", f" {k}") for k in range(6)]) == {k: text.replace("#", f" {k}") for k in range(6)}


def test_generated_pages_against_their_own_blocks(spark):
    """Pages are written from known blocks, between parts that belong to no article; made up for the test."""
    rng = random.Random(11)
    words = ["été", "a &lt; b", "fish &amp; chips", "<b>bold</b> word", "plain", "x&#39;s"]
    plain = ["été", "a < b", "fish & chips", "bold word", "plain", "x's"]
    chrome = ["<nav><ul><li>Home<li>About</ul></nav>", "<div class='ad'>Buy this</div>", "<aside>Aside</aside>", "<!-- <p>no</p> -->", "<script>if (a < b) {}</script>"]
    bodies, want = [], {}
    for k in range(60):
        body, texts = [], []
        for n in range(rng.randint(1, 8)):
            held = [rng.randrange(len(words)) for _ in range(rng.randint(1, 9))]
            tag = rng.choice(["p", "h2", "li", "blockquote", "td"])
            body.append(f"<{tag}>{k}.{n} {'  '.join(words[w] for w in held)}\n</{tag}>" + rng.choice(["", "", *chrome]))
            texts.append(" ".join([f"{k}.{n}", *(plain[w] for w in held)]))
        bodies.append(f"{''.join(rng.sample(chrome, 2))}<article>{''.join(body)}</article><footer>Foot</footer>")
        want[k] = "\n".join(texts)
    assert _texts(spark, bodies) == want


def test_no_pages_and_no_vectors(spark):
    assert pages.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert similar_vectors.similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_notices_repeated_under_a_neutral_name_are_left_out(spark):
    got = _texts(spark, [f"<article><h1>Title {k}</h1><p>Text {k}</p><div class=x1>Buy <b>two</b> for one</div><p>The end</p></article>"
                         f"<div class=x2><p>Open from nine to five</p></div>" for k in range(8)])
    assert got == {k: f"Title {k}\nText {k}\nThe end" for k in range(8)}

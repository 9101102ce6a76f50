"""Repeated lines, ranked search and spelling variants, against plain Python versions on rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilo.llm import ranked_search, repeated_lines, spelling_variants

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
BLANKS = " \t\n\x0b\x0c\r"


def test_repeated_lines_stay_in_one_document(spark):
    rng = random.Random(6)
    common = ["É" * 39 + "x", "  Common LINE of just forty characters, yes\t", "common line of just forty characters, yes", "short", "é" * 40, ""]
    texts = {k: "\n".join(rng.choice([*common, f"a line of text {k} that stands in no other document"]) for _ in range(rng.randint(1, 9)))
             for k in range(60)}
    texts |= {60: None, 61: "", 62: "\n\n", 63: common[0] * 3, 64: (common[0] + "\n") * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(k)
    keeper = {key: max(ids) for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    left = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        left[k] = [line for line in lines if keeper.get(line.strip(BLANKS).translate(LOWER), k) == k]
        left[k] = "\n".join(left[k]), len(lines), len(lines) - len(left[k])
    assert sum(dropped for _, _, dropped in left.values()) > 50
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_lines.line_report(docs).collect()}
    assert got == {k: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for k, (text, n, dropped) in left.items()}
    kept = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert kept == {k: text if texts[k] is not None else None for k, (text, _, _) in left.items()}


def test_lines_of_rows_that_share_an_id_or_lack_one(spark):
    line = "This very line stands in every one of the rows."
    rows = [(k, line) for k in range(4)] + [(3, f"more\n{line}"), (None, line), (None, f"{line}\nmore")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("dropped", F.lit(1)).withColumn("hash", F.lit("x"))
    assert sorted(map(tuple, repeated_lines.line_report(docs).select("n_lines", "n_dropped").collect())) == [(1, 0)] * 5 + [(2, 0)] * 2
    kept = repeated_lines.without_repeated_lines(docs, least_documents=4)
    assert kept.columns == docs.columns
    assert Counter((r[0], r[1]) for r in kept.collect()) == Counter(
        [(0, ""), (1, ""), (2, ""), (3, line), (3, f"more\n{line}"), (None, ""), (None, "more")])


def _ranking(texts: dict, queries: dict, places: int) -> list[tuple]:
    words = {k: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for k, text in texts.items()}
    sizes = {k: sum(counted.values()) for k, counted in words.items()}
    n_docs, n_words, out = sum(n > 0 for n in sizes.values()), sum(sizes.values()), []
    for item, text in queries.items():
        scores = Counter()
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(word in held for held in words.values()) + 1)))
            for k, held in words.items():
                if word in held:
                    scores[k] += weight * (10**9 * held[word] // (1000 * held[word] + 8 * (25 + 75 * sizes[k] * n_docs // n_words)))
        found = sorted(((-score, k) for k, score in scores.items() if score > 0))[:places]
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(found, 1)]
    return sorted(out)


def test_ranked_search_against_scores_of_all_documents(spark):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("Éa", "b7", "C", "ñ", "漢", "x") for b in range(12)]
    usual = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = {k: ", ".join(rng.choices(vocabulary, usual, k=rng.randint(0, 60))) for k in range(1500)}
    texts |= {k: texts[3] for k in range(1500, 1530)} | {1530: None, 1531: "x0 " * 50_000}  # ties and a long text
    queries = {k: " ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for k in range(30)} | {30: None, 31: "", 32: "absent", 33: texts[3]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(list(queries.items()), "item_id int, text string")
    assert sorted(map(tuple, ranked_search.search(docs, items).collect())) == _ranking(texts, queries, 10)


def test_search_stops_before_it_has_read_the_lists():
    rng = np.random.default_rng(3)
    n = 5000
    impact = np.concatenate([np.sort(rng.pareto(1.0, n) * 100)[::-1].astype(np.int64)] * 2)
    lists = ranked_search.ImpactLists(np.tile([0, 1], n), impact.reshape(2, n).T.ravel(), np.arange(0, 2 * n + 1, 2), 2)
    looked_up = []
    whole = lists._look_up
    lists._look_up = lambda docs: looked_up.append(len(docs)) or whole(docs)
    for _ in range(2):
        docs, scores = lists.search((np.array([0, 1]), np.array([1, 2])), 10)
        assert set(range(10)) <= set(docs.tolist()) and (scores == 3 * impact[docs]).all()
    assert sum(looked_up) < n / 10


def _near(u: str, v: str) -> bool:
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    short, long = sorted((u, v), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants_against_all_pairs(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11)))
        counts[word] = rng.choice([2, 30, 400, 5000])
        for _ in range(3):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "b" + word[at]]) + word[at + 1:]] = rng.choice([2, 3, 30, 400])
    near = {u: [v for v in counts if _near(u, v)] for u in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    want = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        want[word] = form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))
    assert any(form.get(form.get(word)) for word in form)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(words).collect()} == want


def test_words_are_counted_after_losing_letters(spark):
    rng = random.Random(9)
    texts = {k: " ".join(rng.choice(["Letters", "Éclairs", "shorts", "language", "well-known_languages1"]) for _ in range(40)) for k in range(300)}
    want = Counter()
    for k, text in texts.items():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{k}:{word}".encode())
            want[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    docs = spark.createDataFrame([*texts.items(), (300, None)], "doc_id long, text string")
    got = {r["word"]: r["n"] for r in spelling_variants.words_of(docs, misspelt=31).collect()}
    assert got == {word: n for word, n in want.items() if len(word) >= 7 and n >= 2} and len(got) > 5


def test_nodes_do_not_depend_on_where_batches_end():
    words = sorted({"".join(random.Random(k).choices("ab", k=7 + k % 6)) for k in range(400)})
    for size in (400, 7, 1):
        node_of, first, before = {}, 1 << 62, None
        for at in range(0, len(words), size):
            nodes, sizes, before = spelling_variants.trie_nodes(words[at:at + size], first, before)
            first = max(first, int(nodes.max()) + 1)
            for word, row, length in zip(words[at:at + size], nodes.tolist(), sizes):
                assert length == len(word)
                for k in range(length + 1):
                    assert node_of.setdefault(word[:k], row[k]) == row[k]
        assert len(set(node_of.values())) == len(node_of)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, name):
    docs = odd_docs if name == "odd" else no_docs
    assert repeated_lines.line_report(docs).count() == docs.count()
    assert repeated_lines.without_repeated_lines(docs, 3, 1).columns == docs.columns
    items = spark.createDataFrame([(1, "the cat"), (1, "the cat"), (1, None), (None, "dog")], "item_id int, text string")
    found = [tuple(r) for r in ranked_search.search(docs, items).select("item_id", "rank", "doc_id").orderBy("item_id", "rank").collect()]
    assert found == ([(None, 1, 1), (None, 2, 1), (1, 1, 1), (1, 2, 1)] if name == "odd" else [])
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.words_of(docs, 3, 1)).count() == (17 if name == "odd" else 0)

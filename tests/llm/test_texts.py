"""Operators on documents, against plain Python versions on small rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigilo.llm import language, mixing, packing, quality, secrets, similar_texts
from vigilo.llm.cutting_stock import cutting_patterns
from vigilo.llm.sampling import weighted_samples
from vigilo.llm.staging import scratch_dir
from vigilo.llm.word_tokens import WordTokenizer
from vigilo.llm.words import word_hashes


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = {10: base, 11: base, 12: base[:150] + ["changed"] + base[151:], 13: base[:100] + [f"x{k}" for k in range(200)],
             14: ["only", "two"], 15: ["only", "two"], 16: []}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["kept"]) for r in similar_texts.similar_texts(docs).collect()}
    assert found == {10: (10, True), 11: (10, False), 12: (10, False), 13: (13, True), 14: (14, True), 15: (14, False), 16: (16, True)}


def test_near_copies_in_a_large_group_are_found_by_their_plain_similarity(spark):
    """Each of 30 texts, a third of the corpus, has a plain similarity of 0.82 with every other one."""
    base = [f"w{k}" for k in range(404)]
    group = [base] + [base[:364] + [f"c{n}x{k}" for k in range(40)] for n in range(29)]
    others = [[f"o{n}x{k}" for k in range(50)] for n in range(60)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(group + others)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in similar_texts.similar_texts(docs).collect()}
    assert found == {k: 0 if k < 30 else k for k in range(90)}


def test_hashes_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["漢字" * 30_000, "a few words", "0af9" * 150_000, "", "ไทย" * 20_000 + " end", "x" * (1 << 18), "漢字" * 30_000, "last"]
    for order in (texts, texts[::-1], ["y" * 4097, *texts]):
        hashes, bounds = word_hashes(pa.array(order))
        for k, text in enumerate(order):
            assert hashes[bounds[k]:bounds[k + 1]].tolist() == word_hashes(pa.array([text]))[0].tolist()
            assert bounds[k + 1] - bounds[k] == len(text.split())


def test_an_id_with_two_texts_links_the_neighbours_of_both(spark):
    def near(prefix: str, changed: int) -> str:
        return " ".join("changed" if k == changed else f"{prefix}{k}" for k in range(200))

    rows = [(7, near("a", -1)), (7, near("b", -1)), (8, near("a", 100)), (9, near("b", 50)), (10, near("c", -1))]
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {7: 7, 8: 7, 9: 7, 10: 10}


def test_samples_agree_as_often_as_the_weighted_similarity():
    both, left, right = (np.arange(a, b, dtype=np.uint64) * np.uint64(977) for a, b in ((0, 300), (300, 360), (360, 400)))
    sets = np.concatenate([both, left, both, right])
    weights = np.where(sets % np.uint64(2) == 0, 1.0, 0.3)
    samples = weighted_samples(sets, np.log(weights), np.array([0, 360, 700]), 2000)
    w = lambda part: np.where(part % np.uint64(2) == 0, 1.0, 0.3).sum()
    assert (samples[0] == samples[1]).mean() == pytest.approx(w(both) / (w(both) + w(left) + w(right)), abs=0.04)


def test_secret_spans_equal_those_of_plain_matching(spark):
    texts = ['été 😀 password = "hunter2x" and Token: ab', "AKIA" + "Z" * 16 + " " + "0af" * 9, "secret=token=abcdef secret:token:abcdef",
             "nothing", None, "x" * 50_000 + " api_key=abcdef1"]  # credentials made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets.secret_report(docs, scratch_dir(spark, "ledger")).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for k, text in enumerate(texts):
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        assert got[k]["spans"] == listed
        assert got[k]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_ledger_scans_a_content_once_per_rule_version(spark):
    ledger = scratch_dir(spark, "ledger")
    docs = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (3, "clean")], "doc_id long, text string")
    for more in (0, 1):
        rows = docs.union(spark.createDataFrame([(4, "passwd=12345678")], docs.schema)) if more else docs
        assert secrets.scan_versions(rows, ledger).where("spans IS NOT NULL").count() == 2 + more
    assert [spark.read.parquet(f"{ledger}/{run}").count() for run in ("000000", "000001")] == [2, 1]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, ledger).collect()}
    assert masked == {1: "[SECRET]", 2: "[SECRET]", 3: "clean"}


def test_texts_that_share_an_id_or_lack_one_are_masked_each_by_its_own_spans(spark):
    rows = [(None, "token=abcdefgh"), (None, "a clean text"), (None, "see passwd=12345678 here"), (5, "secret=abcdefgh"),
            (5, "another clean text"), (5, "x api_key=abcdefgh")]  # credentials made up for the test
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir(spark, "ledger"))
    assert sorted(r["text"] for r in masked.collect()) == [
        "[SECRET]", "[SECRET]", "a clean text", "another clean text", "see [SECRET] here", "x [SECRET]"]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{p}{k}" for k in range(100)) for p in "abc")
    rows = [(None, a), (None, a), (4, a), (3, a + " more"), (7, b), (7, b), (4, c), (None, "no copy of this one")]
    left = similar_texts.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(3, a + " more"), (7, b), (4, c), (None, "no copy of this one")])


def test_mix_meets_the_targets(spark):
    rng = random.Random(1)
    rows = [(k, "w " * rng.randint(1, 40), rng.choice(["a", "b", "c", "d", None])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    left, open_ = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want = {}
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if 2 * sizes[s] <= share * w]
        want |= {s: 2 * sizes[s] for s in full} if full else {s: share * w for s, w in open_.items()}
        left -= sum(2 * sizes[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s in full or full} if full else {}
        for s in full:
            del open_[s]
    for s in sizes:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 40
    assert mixing.mix(docs).count() == sum(r["taken"] // max(r["size"], 1) for r in plan)


def test_an_extra_copy_follows_the_fraction(spark):
    """Over many seeds, the only document of a source gets its extra copy as often as the source's rate asks for."""
    docs = spark.createDataFrame([(k, "w " * 10, "a") for k in range(40)] + [(50, "w " * 400, "b")], "doc_id long, text string, source string")
    taken, seeds = Counter(), 40
    for seed in range(seeds):
        plan = mixing.mixing_plan(docs, weights=(2, 3), share=1.25, seed=seed).collect()
        targets = {r["source"]: r["target"] for r in plan}
        words = Counter()
        for r in plan:
            words[r["source"]] += r["taken"]
        assert words["b"] in (400, 800) and abs(words["a"] - targets["a"]) <= 20
        taken += words
    assert targets == {"a": 400, "b": 600} and 0.3 < taken["b"] / seeds / 400 - 1 < 0.7


def test_token_ids_are_the_tokenizers_own():
    tokenizer = WordTokenizer(packing.default_tokenizer())
    rng = random.Random(2)
    parts = list("aAéñ.,' _-&|<\n\t ́e1٣ßİΣσÿ\x1c漢한😀") + ["<|endoftext|>", "don't", "x.y"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, tokenizer.ids(pa.array(texts))):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once_with_little_padding(spark):
    rng = random.Random(3)
    texts = {k: " ".join(rng.choice(["cat", "dog", "run"]) for _ in range(rng.randint(0, 3000))) for k in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack(docs, packing.default_tokenizer()).toPandas()
    tokenizer = WordTokenizer(packing.default_tokenizer()).tokenizer
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        ids, at = np.array(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1], "<u4"), 0
        for start, length, crc in zip(rows["start"], rows["length"], rows["ids_crc32"]):
            assert start == at and crc == zlib.crc32(ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]] and rows["length"].sum() <= 2048
    assert pieces["length"].sum() / (2048 * pieces["sequence_id"].nunique()) > 0.97


def test_patterns_hold_exactly_the_items():
    counts = {3: 50, 5: 31, 8: 20, 11: 7}
    held = Counter()
    for pattern, times in cutting_patterns(counts, 16):
        assert sum(s * n for s, n in pattern.items()) <= 16
        held.update({s: n * times for s, n in pattern.items()})
    assert held == counts and cutting_patterns({}, 16) == []


def test_forward_sums_all_segmentations():
    p = {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.25, "aba": 0.15, "ababababa": 0.1}
    words = ["abab", "b", "ab" * 8, "ac"]
    sizes, lattice = language.Pieces(list(p)).lattice(words)
    logs = np.log([[x] for x in (*p.values(), 1e-7)])

    def total(word):
        if word.startswith("c"):
            return 1e-7 * total(word[1:])
        return 1.0 if not word else sum(p[q] * total(word[len(q):]) for q in p if word.startswith(q))

    whole = language.forward(lattice, sizes, logs)[np.arange(len(words)), sizes, 0]
    assert np.exp(whole) == pytest.approx([total(word) for word in words])


def test_long_runs_of_letters_are_one_word():
    sizes, lattice = language.Pieces(["a", "ab"]).lattice(["ab" * 5000])
    logs = np.log([[0.01], [0.02], [1e-7]])
    # Each pair of letters is one piece or a piece and an unknown letter.
    assert language.forward(lattice, sizes, logs)[0, -1, 0] == pytest.approx(5000 * np.log(0.02 + 0.01 * 1e-7))


def test_held_out_documents_are_classified_well(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, root).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_in_none_of_the_languages_are_dropped(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    rows = [(-1, "мы купили большой дом в центре города и теперь там живём", None),
            (-2, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)), None)]
    for known in (docs, docs.where("lang = 'en'")):
        kept = language.in_a_language(known.unionByName(spark.createDataFrame(rows, docs.schema)), language.trained_on(known))
        assert kept.where("doc_id < 0").count() == 0 and kept.count() >= 0.99 * known.where(F.col("text").rlike(r"\p{L}")).count()


def test_extra_columns_of_any_name_stay(spark):
    names = ["mix_source", "mix_copies", "secret_blob", "secret_spans", "_row", "row", "doc", "text_hash", "spans", "copies", "a.b"]
    rows = [(k, "one two three password=hunter22", "en", "a", *[f"{name}{k}" for name in names]) for k in range(3)]  # a made-up password
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for out in (mixing.mix(docs), secrets.mask_secrets(docs, scratch_dir(spark, "ledger")), similar_texts.without_near_copies(docs),
                language.in_a_language(docs, language.trained_on(docs))):
        assert out.columns == docs.columns
        kept = out.drop("text").collect()
        assert kept and {tuple(r) for r in kept} <= {(r[0], *r[2:]) for r in rows}


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, name):
    docs = odd_docs if name == "odd" else no_docs
    rows, ids = docs.count(), docs.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
    model = language.trained_on(docs)
    assert language.classify(docs, model).count() == rows
    assert language.classify(docs, model).where("doc_id = 4 AND lang_pred != 'und'").count() == 0
    assert language.in_a_language(docs, model).columns == docs.columns
    assert similar_texts.similar_texts(docs).count() == ids
    assert similar_texts.without_near_copies(docs).columns == docs.columns
    assert secrets.secret_report(docs, scratch_dir(spark, "ledger")).count() == rows
    assert secrets.mask_secrets(docs, scratch_dir(spark, "ledger")).columns == docs.columns
    assert mixing.mixing_plan(docs).count() == rows and mixing.mix(docs).columns == docs.columns
    assert packing.pack(docs, packing.default_tokenizer()).where("start = 0").count() == rows
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(docs, quality.train(docs, none)).count() == rows

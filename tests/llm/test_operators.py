"""Small tables with NULLs, empty and long texts, repeated rows and clashing column names."""

import hashlib
import os
import re
import zlib
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkcast.llm import licenses, recurrent
from rinkcast.llm import near_duplicates as near_duplicates_module
from rinkcast.llm.bpe import Encoder, encode_texts
from rinkcast.llm.components import connected_components
from rinkcast.llm.decontamination import find_leaks
from rinkcast.llm.embeddings import near_duplicate_vectors
from rinkcast.llm.languages import identify_languages, language_models
from rinkcast.llm.likelihood import score_texts, train_language_model
from rinkcast.llm.near_duplicates import near_duplicates
from rinkcast.llm.secrets import corpus_samples, find_secrets, listed, masked, random_string_weights
from rinkcast.llm.shards import balanced_shards, contiguous_cuts
from rinkcast.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, id string, score int, row int"


def words(seed, n, stem=""):
    rng = np.random.default_rng(seed)
    return " ".join(f"{stem}{rng.integers(500):x}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    texts = [base, base, base.replace(" ", "  ", 3), base + " one more", words(2, 200), None, "", " \n ", "!!", "single",
             "SINGLE", words(3, 5000), "Grüße und ☃", words(2, 100) + " " + words(9, 100)]
    rows = [(i, t, "xy", "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 130)}


def test_large_group_of_altered_copies_matches_brute_force(spark, monkeypatch):
    """Copies altered to different degrees, compared over several blocks."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_WEIGHT", 1 << 12)
    rng = np.random.default_rng(5)
    texts = []
    for i in range(120):
        words = [f"w{j}" for j in range(100)]
        for place in rng.choice(100, i % 12, replace=False):
            words[place] = f"x{rng.integers(40)}"
        texts.append(words)
    sets = [set(zip(t, t[1:])) for t in texts]
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(df, words=2).collect()} == dict(enumerate(least))
    assert 1 < len(set(least)) < len(least)


def test_links_of_rows_without_an_id_are_kept(spark):
    """The text between two others has no id of its own, and connects them."""
    start = words(31, 60).split()
    middle, last = start[:55] + words(32, 5, "m").split(), words(33, 5, "l").split() + start[5:55] + words(32, 5, "m").split()
    texts = [(1, " ".join(start)), (None, " ".join(middle)), (None, " ".join(middle)), (2, " ".join(last)), (None, "apart from all")]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, False), (0, 1, False), (0, 1, False), (1, 1, True), (2, 1, False)]


def test_near_duplicates_match_brute_force(docs, nothing):
    rows = near_duplicates(docs, words=2).collect()
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    assert len(rows) == docs.count()
    for r in rows:
        own = sets[r["doc_id"]]
        linked = [k for k, s in sets.items() if own and s and 100 * len(own & s) >= 80 * len(own | s)]
        assert (r["n_shingles"], r["component_id"]) == (len(own), min(linked, default=r["doc_id"]))
        assert r["kept"] == (r["component_id"] == r["doc_id"])
    assert near_duplicates(nothing).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres, rows = rng.standard_normal((8, 12)), []
    for i in range(300):
        rows.append((i, (centres[i % 8] + rng.standard_normal(12) * 0.1 * (i % 3)).tolist(), i % 2, 0))
    rows += [(900, None, 0, 0), (901, [0.0] * 12, 0, 0), (902, [float("nan")] * 12, 0, 0), (903, rows[0][1], None, 0), (904, [], 0, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df).collect()}
    units = np.array([r[1] for r in rows[:300]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:300]])
    close = (units @ units.T >= 0.98) & (label[:, None] == label)
    assert [found[i]["n_links"] for i in range(300)] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))


def test_languages(spark, docs, nothing):
    # Made-up languages with their own syllables.
    rng = np.random.default_rng(0)
    tongues = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "urt", "enz", "ück"]}
    say = lambda k, n: " ".join("".join(rng.choice(tongues[k], 3)) for _ in range(n))
    table = spark.createDataFrame([(i, say(k, 80), k) for i in range(40) for k in tongues] + [(99, None, "aa"), (98, "kalo", None)],
                                  "doc_id long, text string, lang string")
    models = language_models(table)
    mixed = say("aa", 100) + " " + say("bb", 60)
    tried = spark.createDataFrame([(0, say("aa", 30)), (1, say("bb", 30)), (2, mixed), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(tried, models).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert set(found[2]["shares"]) == {"aa", "bb"} and 0.4 < found[2]["score"] < 0.8 < found[0]["score"]
    assert {r["lang_pred"] for r in identify_languages(docs, language_models(nothing)).collect()} == {"und"}


def test_likelihoods(spark, docs):
    import collections
    found = {r["doc_id"]: r for r in score_texts(docs, train_language_model(docs.filter("doc_id % 2 = 0"))).collect()}
    counts = collections.Counter()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    for r in docs.filter("doc_id % 2 = 0").collect():
        counts.update(tokens(r["text"]))
    total = sum(counts.values())
    for r in docs.collect():
        own, row = tokens(r["text"]), found[r["doc_id"]]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_network_learns_from_every_text_of_a_large_table(spark):
    """Texts of the same words in different orders: only the network can tell which word follows."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.permutation(list("abcdefghijkl"))) for _ in range(6)]
    pick = F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int"))
    model = train_language_model(spark.range(0, 18_000, 1, 2).select(pick.alias("text")))
    tried = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gains = [r["score"] - r["base_score"] for r in score_texts(tried, model).collect()]
    assert min(gains) > 0.7 * max(gains) > 0


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    flat = recurrent.initial(rng.random(recurrent.HEAD) * 100, rng.random(recurrent.TAIL_CLASSES)).astype(float)
    inputs, targets = rng.integers(0, recurrent.INPUTS, (2, 5, 3))
    inputs[2, 1] = recurrent.END
    state = rng.standard_normal((3, recurrent.HIDDEN))
    slopes = recurrent.gradient(flat, inputs, targets, state)[1]
    for i in rng.choice(np.flatnonzero(slopes), 10):
        step = np.zeros_like(flat)
        step[i] = 1e-5
        change = recurrent.gradient(flat + step, inputs, targets, state)[0] - recurrent.gradient(flat - step, inputs, targets, state)[0]
        assert change / 2e-5 == pytest.approx(slopes[i], rel=1e-3, abs=1e-4)


def test_secrets(spark, nothing):
    # Made-up credentials.
    texts = ['é Password: "hunter22" and token=abc', "AKIA" + "Q7" * 9 + " then " + "0a1b" * 7, "secret=token: abcdef1", None, "plain words",
             "api_key = x9/Y+z_10 password=pass12"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(df, random_string_weights(corpus_samples(df)))
    rows = {r["id"]: r for r in found.select("id", listed(found["spans"]).alias("s"), masked(found["text"], found["spans"]).alias("m")).collect()}
    assert [rows[i]["s"] for i in range(6)] == ["assign:2:21", "access:0:22,hex:28:56", "", "", "", "assign:0:19,assign:20:35"]
    assert rows[0]["m"] == 'é [SECRET]" and token=abc' and rows[5]["m"] == "[SECRET] [SECRET]"
    samples = [("".join(np.random.default_rng(i).choice(list("abcdefXYZ0123456789"), 30)), True) for i in range(60)] + [("international_organization", False)] * 60
    weights = random_string_weights(spark.createDataFrame(samples, "value string, secret boolean"))
    odd = spark.createDataFrame([(0, "see f0Z9a8X7b6Y5c4d3e2Z1 and international_organization")], "doc_id long, text string")
    assert [s["value"] for s in find_secrets(odd, weights).first()["spans"]] == ["f0Z9a8X7b6Y5c4d3e2Z1"]
    assert find_secrets(nothing, random_string_weights(corpus_samples(nothing))).count() == 0


def test_cuts_are_minimax():
    def least(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), least(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    rng = np.random.default_rng(1)
    for _ in range(40):
        sizes, shards = rng.integers(1, 30, rng.integers(0, 8)).tolist(), int(rng.integers(1, 5))
        cuts = [0, *contiguous_cuts(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == least(sizes, shards)


def test_shards(docs, nothing):
    rows, texts = balanced_shards(docs, 4).collect(), {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert len(rows) == docs.count() and all(r["size"] == len(texts[r["doc_id"]]) + 1 for r in rows)
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in rows)
    for shard in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert len({r["shard"] for r in rows if r["doc_id"] in (0, 1)}) == 1
    assert balanced_shards(nothing).count() == 0


def test_toxicity(spark, nothing):
    rows = [(i, words(i, 60) + (" you blorgish creature " if i % 4 == 0 else " you fine creature "), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "blorgish", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(table.filter("doc_id % 3 > 0 or doc_id >= 900"))
    found = {r["doc_id"]: r for r in score_toxicity(table, model).collect()}
    assert all(found[i]["predicted"] == y for i, _, y in rows) and found[901]["predicted"] == 1 and found[900]["predicted"] == 0
    assert 0 <= score_toxicity(table, train_toxicity(nothing.selectExpr("text", "1 as toxic"))).first()["score"] <= 1


def test_toxicity_with_hundreds_of_marking_words(spark):
    # Made-up marking words; each toxic text holds one of them.
    rng = np.random.default_rng(8)
    marks = ["".join(rng.choice(list("ghijklmnopqrstuvwxyz"), 9)) for _ in range(300)]
    rows = [(i, words(i, 30) + (f" {marks[i // 2 % 300]} " if i % 2 else " ") + words(i + 9000, 10), i % 2) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(table, train_toxicity(table.filter("doc_id < 2400")), threshold=0.5).filter("doc_id >= 2400").collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in found]) > 0.97


def test_bpe_matches_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    with open(path) as file:
        coder = Encoder(file.read())
    rng = np.random.default_rng(3)
    letters = list("aab   \n\t'stdre019éü漢🙂\x1c\x85\xa0!?²") + ["<|endoftext|>"]
    for text in ("".join(rng.choice(letters, rng.integers(30))) for _ in range(2000)):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in encode_texts(docs, path).collect():
        ids = known.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids"] == np.array(ids, "<u4").tobytes() and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_bpe_of_long_texts_without_spaces(spark):
    """Long pieces take their own path, which keeps nothing, and ids come in several batches."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("abcdeést"), 400_000)), "ab " * 700_000, "x" * 257, " " * 300 + "é" * 129, "7" * 1000]
    with open(path) as file:
        coder = Encoder(file.read())
    kept = len(coder.states)
    coder.encode(texts[0])
    assert len(coder.states) == kept and len(coder.known) == 0
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string").coalesce(1), path).collect()
    ids = [np.array(known.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [r["ids"] for r in rows] == ids * 3


def test_leaks(spark, docs):
    items = {i: words(100 + i, 12 + 5 * i, "q") for i in range(10)}
    bench = spark.createDataFrame([*items.items(), (50, None), (51, "")], "item_id long, text string")
    reworded = items[6].split()
    reworded[3::6] = ["changed"] * len(reworded[3::6])
    rows = [(i, words(i, 150) + " " + t.upper().replace(" ", ", ") + " " + words(50 + i, 90)) for i, t in items.items()]
    rows += [(20, words(20, 90) + " " + " ".join(reworded)), (21, words(21, 300)), (22, None), (23, ""), (24, items[9][:40] + words(24, 90))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted([(i, i) for i in items] + [(20, 6)])
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_licenses(spark, docs):
    rows = [(i, words(i, 70) + "\n" + re.sub(" ", "  ", text) + " " + words(i, 40)) for i, (_, text) in enumerate(licenses.NOTICES)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, n) for i, (n, _) in enumerate(licenses.NOTICES)}
    assert licenses.find_licenses(docs).count() == 0


def test_licenses_by_version_and_full_text(spark):
    text = lambda name: (files("rinkcast.llm") / "license_texts" / f"{name}.txt").read_text("utf-8").split()
    tried = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
             "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "All-rights-reserved": "All rights reserved.",
             "LGPL-2.1": "Released under the GNU Lesser General Public License, version 2.1.",
             "MPL-2.0": " ".join(text("MPL-2.0")[900:1000]), "ISC": " ".join(text("ISC")), "Apache-2.0": " ".join(text("Apache-2.0")[300:400])}
    rows = [(name, words(i, 70) + "\n" + t + " " + words(i, 40)) for i, (name, t) in enumerate(tried.items())]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((name, name) for name in tried)

"""Text models on held-out rows; shards and packed sequences as exact round trips."""

import os
import random

from panelcast.llm import language_id, packing, quality_classifier, sharding, toxicity


def test_language_of_unseen_words_and_odd_rows(spark):
    rows = [("the house and the garden of their friend", "en"), ("das haus und der garten von ihrem freund", "de")] * 5
    model = language_id.fit_language_model(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, "the gardens"), (2, "der gartenzaun"), (3, None), (4, "123 !"), (5, "the " * 9000), (6, "² ½ ③")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(spark, docs, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und"}


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    rows = [(f"the house and the garden of their friend number{i} number{i}", "en") for i in range(3000)]
    rows += [(f"das haus und der garten von ihrem freund {i}", "de") for i in range(4)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_rows=100, max_words=40, max_grams=200)
    assert model.languages == ["de", "en"] and {"haus", "und", "the", "house"} <= set(model.words)
    docs = spark.createDataFrame([(1, "the friend of the garden"), (2, "der garten und das haus")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(spark, docs, model).collect()}
    assert got == {1: "en", 2: "de"}


def test_grades_are_ordered(spark):
    rng = random.Random(2)
    words = lambda: " ".join(rng.choices(["we", "went", "home", "and", "ate", "all", "of", "it"], k=20))
    rated = [(words() + " !!!" * (2 - g) + (" ###" if g == 0 else ""), g) for g in (0, 1, 2) for _ in range(40)]
    model = quality_classifier.fit_quality_model(spark.createDataFrame(rated, "text string, grade int"), grades=3)
    assert model.thresholds == sorted(model.thresholds)
    docs = spark.createDataFrame([(0, words() + " !!! ### !!!", "x"), (2, words(), "x"), (9, None, "x")], "doc_id long, text string, tail_1 string")
    got = {r["doc_id"]: r for r in quality_classifier.rate_quality(docs, model).collect()}
    assert got[0]["expected_grade"] < 1 < got[2]["expected_grade"] and len(got) == 3
    assert all(r["tail_1"] >= r["tail_2"] for r in got.values())


def test_identity_terms_do_not_change_the_toxicity_score(spark):
    # Insults and neutral sentences made up for this test; the term "muslim" stands mostly in toxic ones.
    toxic = [(f"that muslim neighbour is an idiot {i}", 1) for i in range(20)]
    civil = [(f"the christian neighbour is kind {i}", 0) for i in range(20)]
    rows = spark.createDataFrame(toxic + civil, "text string, toxic int")
    docs = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour"), (3, "you idiot"), (4, None)], "doc_id long, text string")
    score = lambda penalty: {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(spark, rows, penalty=penalty)).collect()}
    free, fair = score(0.0), score(5.0)
    assert abs(fair[1] - fair[2]) < 0.05 and abs(fair[1] - fair[2]) <= abs(free[1] - free[2]) + 1e-9
    assert fair[3] > fair[2] and 0 <= fair[4] <= 1


def test_shards_are_balanced_and_gapless(spark):
    rows = [(i, "t" * (i * 37 % 900)) for i in range(800)] + [(5, None), (None, "copy")] + [(1000 + i, "copy") for i in range(30)]
    got = sharding.balanced_shards(spark, spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert len(got) == len(rows)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes)
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got))) for s in range(8))


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["the", "garden", "naïve", "x1", "\n"], k=rng.randrange(400))), f"s{i % 3}") for i in range(60)]
    rows += [(100, None, None), (101, "", "s0"), (102, "it's (A.B) e\u0301.x\ty2k \"Ünd\", z!", "s0"), (103, "x<|endoftext|>y <|EndOfText|>", "s1")]
    packed = packing.pack_mixture(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for key, text, _ in rows:
        mine = sorted((r for r in packed if r["doc_id"] == key), key=lambda r: r["start"])
        assert [t for r in mine for t in r["ids"]] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == 256 for s in list(filled)[:-1])

"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest

from panelcast.llm.jaccard_join import near_duplicate_groups


def brute_force(rows, words=5, similarity=0.75):
    sets = []
    for _, text in rows:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((key, len(sets[i]), min(rows[j][0] for j, g in enumerate(group) if g == group[i]))
                  for i, (key, _) in enumerate(rows))


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(6, 150))] for _ in range(12)]
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", " \n ", "one two", "ONE two", "x " * 5000]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = "edit"
            texts += [" ".join(edited), " ".join(edited + passage)]
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in rows], "doc_id long, text string, n_shingles long, bucket string")
    got = near_duplicate_groups(spark, docs, block=16).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, None), (None, "lone text")],
                                 "doc_id long, text string")
    got = [tuple(r) for r in near_duplicate_groups(spark, docs).collect()]
    assert sorted(got, key=str) == [(1, 2, 1), (1, 2, 1), (None, 0, None), (None, 1, None)]
    assert near_duplicate_groups(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [300])
def test_a_large_group_of_near_copies_is_one_group(spark, copies):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i % 190] + [f"edit{i}"] + words[i % 190:])) for i in range(copies)]
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["component_id"] for r in got.select("component_id").distinct().collect()] == [0]

"""Spelling groups against a comparison of all pairs of words."""

import random

import pytest

from panelcast.llm.spelling import deletion_prints, spelling_variants, text_words


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, shortest=5, least=3):
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    forms, rows = {}, []
    for word in counts:
        others = sorted((x for x in counts if near(word, x)), key=lambda x: (-counts[x], x))
        forms[word] = (len(others), others[0] if others and counts[others[0]] >= 2 * counts[word] else None)
    for word, (found, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        rows.append((word, form, root, counts[word], found, counts.get(form)))
    return sorted(rows)


@pytest.mark.parametrize("letters,sizes,deepest", [("ab", (3, 9), 40), ("abcdé", (4, 6), 40), ("ab", (4, 9), 6)])
def test_groups_match_brute_force(spark, letters, sizes, deepest):
    rng = random.Random(5)
    counts = {}
    for _ in range(150):
        counts["".join(rng.choices(letters, k=rng.randint(*sizes)))] = rng.choice([1, 2, 3, 5, 8, 20, 50])
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1)]
    words = spark.createDataFrame(rows, "word string, form string, n int")
    got = spelling_variants(spark, words, deepest=deepest)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(counts)


def test_very_long_words(spark):
    base = "ab" * 1500
    counts = {base: 8, base[:-1]: 3, base[:50] + "x" + base[51:]: 3, base + "xyz": 9}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    got = {r["word"]: (r["n_near"], r["root"]) for r in spelling_variants(spark, words).collect()}
    assert got == {base: (2, base), base[:-1]: (1, base), base[:50] + "x" + base[51:]: (1, base), base + "xyz": (0, base + "xyz")}


def test_deletion_prints_name_the_shorter_words():
    word = "letter"
    whole = {deletion_prints(word[:i] + word[i + 1:])[0] for i in range(len(word))}
    assert whole == set(deletion_prints(word)[1:]) and len(whole) == 5


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Straße ÉTÉ don't x-ray"), (2, None), (3, ""), (4, "1 2 _")], "doc_id long, text string")
    got = [(r["doc_id"], r["word"]) for r in text_words(docs).collect()]
    assert got == [(1, w) for w in ("straße", "ÉtÉ", "don", "t", "x", "ray")]
    assert spelling_variants(spark, text_words(docs)).count() == 0

"""Company names in texts, compared with a plain search; all names and texts are made up for the test."""

import datetime as dt
import random
import re

from panelcast.operators.mentions import company_names, name_mentions

DAY = dt.date(2024, 1, 2)


def plain_search(texts, names):
    tokens = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text)]
    out = {}
    for i, *parts in texts:
        for p, text in enumerate(parts):
            own = tokens(text)
            hits = {(at, at + len(n), n) for n in names.values() for at in range(len(own)) if tuple(own[at:at + len(n)]) == n}
            for at, end, n in hits:
                if not any(a <= at and end <= e and e - a > end - at for a, e, _ in hits):
                    for t in (t for t, own_name in names.items() if own_name == n):
                        out.setdefault((i, t), [0, 0])[p] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_mentions_match_a_plain_search(spark):
    listed = [("A", "Iron  Ridge Holdings, Inc."), ("B", "Iron Ridge Steel S.A."), ("C", "IRON"), ("D", "iron-ridge"), ("E", "Group Ltd"),
              ("F", "Ridge Ridge"), ("G", None), ("H", "Éclat 9")]
    names = {"A": ("iron", "ridge"), "B": ("iron", "ridge", "steel"), "C": ("iron",), "D": ("iron", "ridge"), "F": ("ridge", "ridge"), "H": ("éclat", "9")}
    got_names = company_names(spark.createDataFrame(listed, "ticker string, name string"))
    assert {r["ticker"]: tuple(r["name"]) for r in got_names.collect()} == names
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice(["Iron", "ridge", "STEEL", "éclat", "9", "group", "ore"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    texts = [(i, text(i % 5), text(i)) for i in range(60)]
    articles = spark.createDataFrame([(i, DAY, t, b) for i, t, b in texts], "article_id long, created date, title string, body string")
    got = {(r["article_id"], r["ticker"]): (r["n_title"], r["n_body"]) for r in name_mentions(articles, got_names).collect()}
    assert got == plain_search(texts, names)
    assert name_mentions(articles, got_names.limit(0)).count() == 0

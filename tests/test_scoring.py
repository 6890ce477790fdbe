"""Reply validation, retries and the trainable text classifier."""

import tempfile

import pytest

from panelcast.operators.scoring import (ask_with_retries, classify_texts, fit_text_classifier, parse_reply,
                                         prompted_scores)


@pytest.mark.parametrize("reply,label", [("2", 2), (" 1", 1), ("2\n", 2), ("3", None), ("1.0", None),
                                         ("up", None), ("", None), (None, None), ("-1", None), ("Score: 2", None)])
def test_parse_reply(reply, label):
    assert parse_reply(reply) == label


def _scripted(replies):
    """A made-up chat service for the test that answers from a fixed script."""
    it = iter(replies)

    def ask(ticker, text):
        r = next(it)
        if isinstance(r, BaseException):
            raise r
        return r
    return ask


def test_valid_fifth_reply_is_kept():
    assert ask_with_retries(_scripted(["up", "", "3", "1.0", "1"]), "GRX", "x") == (1, 5, "ok")


def test_five_bad_replies_give_null():
    assert ask_with_retries(_scripted(["up"] * 5), "GRX", "x") == (None, 5, "invalid")


def test_timeout_gives_null_after_one_try():
    assert ask_with_retries(_scripted([TimeoutError()]), "GRX", "x") == (None, 1, "timeout")


def test_prompted_scores_distributed(spark):
    # Made-up article pairs for the test.
    pairs = spark.createDataFrame([("AL", 1, "rose"), ("AL", 1, "rose"), ("ALX", 2, "fell"), ("GRX", 3, None)],
                                  "ticker string, article_id bigint, text string")

    def ask(ticker, text):
        return {"rose": "2", "fell": "0"}.get(text or "", "maybe")
    rows = {(r.ticker, r.article_id): (r.label, r.attempts, r.status)
            for r in prompted_scores(pairs, ask, partitions=2).collect()}
    assert rows == {("AL", 1): (2, 1, "ok"), ("ALX", 2): (0, 1, "ok"), ("GRX", 3): (None, 5, "invalid")}


def test_text_classifier_learns_planted_words(spark):
    # Made-up texts for the test: the label is planted in one cue word.
    rows = []
    for i in range(60):
        rows.append((f"copper demand rose strongly w{i} plant mill", 2))
        rows.append((f"copper demand fell sharply w{i} plant mill", 0))
        rows.append((f"copper demand flat steady w{i} plant mill", 1))
    df = spark.createDataFrame(rows, "text string, label int")
    path = tempfile.mkdtemp(prefix="textclf-") + "/model"
    fit_text_classifier(df, path)
    test = spark.createDataFrame([(1, "prices rose"), (2, "prices fell"), (3, "flat steady"), (4, None)],
                                 "id int, text string")
    got = {r.id: r.label for r in classify_texts(test, path).collect()}
    assert got == {1: 2, 2: 0, 3: 1}


def test_the_text_classifier_fits_only_buckets_that_vary(spark, tmp_path):
    from panelcast.operators.scoring import fit_text_classifier
    rows = [("the price rose", 2), ("the price fell", 0), ("the price held", 1)] * 3
    model = fit_text_classifier(spark.createDataFrame(rows, "text string, label int"), str(tmp_path / "model"))
    assert model.stages[-1].numFeatures == 3

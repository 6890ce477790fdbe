"""Credential findings in text, with false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.sampling import bounded_sample

SPACE = r"[\x20\x09-\x0D]+"
#: A run that is long enough to be a key, token or hash; 8 characters do for an assigned value.
CANDIDATE = r"""(?:[A-Za-z0-9+/_\-]{16,}|(?<=[=:]["']?)[A-Za-z0-9+/_\-]{8,})={0,2}"""
#: How keys of well-known issuers begin.
ISSUED = r"^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|rk_live_|xox[abps]-|SG\.)"
#: Words that name a credential nearby.
CREDENTIAL_WORDS = ["token", "secret", "password", "passwd", "apikey", "api_key", "access_key", "private_key", "auth",
                    "credential", "bearer", "key"]
#: A name that holds a credential word, and the ``=`` or ``:`` after it, with the quotes and spaces around.
NAME = f"(?:{'|'.join(CREDENTIAL_WORDS)})" + r"[\w\-]{0,64}+"
SIGN = r"""[\\"'`\])]{0,4}\s*+(?:=>|:=|[=:])\s*+"""
#: What is assigned: all between quotes, or else all up to the next space.
VALUE = r"""\\?"[^"\r\n]+"|\\?'[^'\r\n]+'|`[^`\r\n]+`|\\?["'`]?[^\s"'`]\S*+"""
ASSIGNMENT = rf"({NAME}{SIGN})({VALUE})(\S*+)(?:\s++(\S++))?"
#: Only the name is consumed, so an assignment within the value of another one is found too.
ASSIGNMENTS = f"(?i)(?=({ASSIGNMENT})){NAME}"
#: The password of a user in a URL.
URL_PASSWORD = r"(?i)(\b[a-z][a-z0-9+.\-]{1,20}://[^\s:/@]{0,64}:)([^\s/@]+)@"
#: Shorter secrets are ordinary strings elsewhere in a text.
UNMISTAKABLE = 8
#: Frequent English letter pairs; ordinary words are made of them, random keys are not.
COMMON_PAIRS = ["th", "he", "in", "er", "an", "re", "nd", "at", "on", "nt", "ha", "es", "st", "en", "ed", "to", "it",
                "ou", "ea", "hi", "is", "or", "ti", "as", "te", "et", "ng", "of", "al", "de", "se", "le", "sa", "si",
                "ar", "ve", "ra", "ld", "ur", "ch", "ie", "ei", "un", "be", "ge", "io", "me", "ci", "co", "ue"]
#: Parts of words that identifiers, paths and placeholders are built from.
DICTIONARY = ["example", "placeholder", "changeme", "sample", "test", "your", "name", "file", "path", "user", "data",
              "index", "value", "config", "module", "class", "http", "html", "image", "version", "static", "public",
              "tion", "ment", "ing", "keit", "heit", "lich", "schaft", "ation", "mente", "ción"]
FEATURES = ["length", "transitions", "digit_share", "pair_share", "dictionary_share", "in_path", "quoted", "named",
            "issued", "sign_share"]


def secret_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of 16 or more key characters, or 8 after ``=`` or ``:``, and every value assigned to a credential's
    name or to the user of a URL, with its neighbouring words and features.

    Returns ``key``, ``candidate``, ``before`` (up to two words), ``word`` (the word it stands in), ``after`` and
    the columns of ``FEATURES``. Each occurrence is a row. Null and empty texts have none. Assigned values are
    whole, signs included; their neighbouring words begin at the name.
    """
    found = _key_runs(docs, key, text).unionByName(_assigned_values(docs, key, text)).unionByName(_url_passwords(docs, key, text))
    size = F.length("candidate")
    lower = F.lower("candidate")
    left = lambda pattern, value=lower: F.length(F.regexp_replace(value, pattern, ""))
    context = F.lower(F.concat_ws(" ", "before", F.split_part("word", F.col("candidate"), F.lit(1))))
    return found.select(
        F.col("_key").alias(key), "candidate", "before", "word", F.coalesce("after", F.lit("")).alias("after"),
        size.cast("double").alias("length"),
        (F.length(F.regexp_replace("candidate", "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size).alias("transitions"),
        (1 - left("[0-9]") / size).alias("digit_share"),
        (1 - left("|".join(COMMON_PAIRS)) / size).alias("pair_share"),
        (1 - left("|".join(DICTIONARY)) / size).alias("dictionary_share"),
        F.col("in_path").cast("double").alias("in_path"),
        F.col("word").rlike(r"""["'`]""").cast("double").alias("quoted"),
        context.rlike("|".join(CREDENTIAL_WORDS)).cast("double").alias("named"),
        F.col("candidate").rlike(ISSUED).cast("double").alias("issued"),
        (1 - left(r"[^\p{L}\p{N}]") / size).alias("sign_share"))


def _key_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of key characters."""
    whole = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.col("_text").rlike(CANDIDATE))
    words = whole.select("_key", F.split("_text", SPACE).alias("_w"), F.size(F.split("_text", SPACE)).alias("_n"))
    near = F.filter(F.transform("_w", lambda w, i: F.when(F.length(w) >= 9, F.struct(
        w.alias("word"), F.concat_ws(" ", F.get("_w", i - 2), F.get("_w", i - 1)).alias("before"),
        F.get("_w", i + 1).alias("after")))), lambda x: x.isNotNull() & x["word"].rlike(CANDIDATE))
    return (words.select("_key", F.explode(near).alias("_c")).select("_key", "_c.*")
            .select("*", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("candidate"),
                    F.col("word").rlike(r"://|[@\\]|\.[a-z]{2,4}\b|/.*/").alias("in_path")))


def _assigned_values(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Whole values assigned to a credential's name, except those that are found as runs of key characters."""
    part = lambda n: F.regexp_extract("_all", f"(?i)^{ASSIGNMENT}", n)
    parts = (docs.select(F.col(key).alias("_key"), F.explode(F.regexp_extract_all(text, F.lit(ASSIGNMENTS), F.lit(1))).alias("_all"))
             .select("_key", part(1).alias("_name"), part(2).alias("_value"), part(3).alias("_rest"), part(4).alias("after")))
    quoted = F.regexp_extract("_value", r"""^\\?(["'`])(.+?)\\?\1$""", 2)
    bare = F.regexp_replace("_value", r"""^\\?["'`]|(?<![,;.)\]}>"'`])[,;.)\]}>"'`]++$""", "")
    touching = F.regexp_extract("_name", r"\S*+$", 0)
    return (parts.select(
        "_key", F.concat(touching, "_value", "_rest").alias("word"),
        F.trim(F.regexp_replace(F.regexp_replace("_name", r"(?<!\S)\S++$", ""), SPACE, " ")).alias("before"),
        "after", F.when(quoted != "", quoted).otherwise(bare).alias("candidate"))
        .filter("candidate != ''")
        .filter(~F.array_contains(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)), F.col("candidate")))
        .withColumn("in_path", F.col("candidate").rlike(r"://|\w@[\w\-]+\.[a-z]|^[~.]{0,2}[/\\]|\.[a-z]{2,4}$")))


def _url_passwords(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Passwords in URLs, as values assigned to the word ``password``."""
    holding = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.contains("_text", F.lit("://")))
    urls = holding.select("_key", F.explode(F.regexp_extract_all("_text", F.lit(URL_PASSWORD), F.lit(0))).alias("word"))
    return urls.select("_key", "word", F.lit("password").alias("before"), F.lit("").alias("after"),
                       F.regexp_extract("word", URL_PASSWORD, 2).alias("candidate"), F.lit(False).alias("in_path"))


def label_by_evidence(candidates: DataFrame) -> DataFrame:
    """Labelled findings for corpora that nobody has reviewed: adds ``is_secret``, keeping only clear cases.

    A candidate is a secret if it begins like the keys of a well-known issuer, or if a
    credential word names it and it mixes letters and digits unlike a word, path, phrase or piece of code. It is none
    if nothing names it and it lacks letters or digits, lies in a path or is mostly
    dictionary words, or if it is named but only an ordinary word or phrase, code or under 4 characters. Others are left for the model to decide. Reviewed findings, where
    there are any, should be used instead.
    """
    digits = F.col("candidate").rlike("[0-9]")
    letters = F.col("candidate").rlike("[A-Za-z]")
    issued = F.col("issued") == 1
    mixed = letters & digits & (F.col("dictionary_share") < 0.3) & (F.col("in_path") == 0)
    phrase_or_code = F.col("candidate").rlike(r"\s|\w[(\[{]")
    mixed = mixed & ~phrase_or_code & (F.col("length") >= UNMISTAKABLE)
    idle = phrase_or_code | F.col("candidate").rlike(r"^\p{L}?\p{Ll}*$") | (F.col("length") < 4)
    plain = ~issued & (~digits | ~letters | (F.col("in_path") == 1) | (F.col("dictionary_share") >= 0.6))
    label = F.when(issued | (F.col("named") == 1) & mixed, 1.0).when(
        F.when(F.col("named") == 0, plain).otherwise(idle), 0.0)
    return candidates.withColumn("is_secret", label).filter("is_secret is not null")


def fit_secret_forest(findings: DataFrame, max_rows: int = 20_000, trees: int = 30,
                      seed: int = 7) -> RandomForestClassificationModel | None:
    """Random forest over findings with ``is_secret`` (0 or 1), on about ``max_rows`` of each label.

    None if there are no findings of one of the labels, so nothing can be told apart.
    """
    parts = [bounded_sample(findings.filter(F.col("is_secret") == label).select(*FEATURES, "is_secret", "candidate"),
                            ["candidate"], max_rows) for label in (0.0, 1.0)]
    if any(p.isEmpty() for p in parts):
        return None
    rows = _assembled(parts[0].unionByName(parts[1]))
    return RandomForestClassifier(featuresCol="_features", labelCol="is_secret", numTrees=trees, maxDepth=6, seed=seed).fit(rows)


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)


def confirmed_secrets(candidates: DataFrame, forest: RandomForestClassificationModel | None,
                      threshold: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets, with their ``probability``.

    Without a forest, issued keys and candidates that a credential word names are confirmed with probability 1, so
    nothing is missed for want of training data.
    """
    if forest is None:
        return candidates.filter("issued = 1 or named = 1 and digit_share > 0").withColumn("probability", F.lit(1.0))
    scored = forest.transform(_assembled(candidates))
    probability = F.element_at(vector_to_array("probability"), 2)
    return scored.select(*candidates.columns, probability.alias("_p")).filter(F.col("_p") >= threshold) \
        .withColumnRenamed("_p", "probability")


def redact(text: Column, secrets: Column, mark: str = "<SECRET>") -> Column:
    """``text`` with every string of the array ``secrets`` replaced by ``mark``, long ones first.

    Secrets under ``UNMISTAKABLE`` characters are replaced only where they follow ``=`` or ``:``.
    """
    ordered = F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a))
    quoted = lambda secret: F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    assigned = lambda secret: F.concat(F.lit(r"""([=:]>?\s*+\\?["'`]?)"""), quoted(secret), F.lit(r"(?![\p{L}\p{N}])"))
    return F.aggregate(ordered, text, lambda left, secret: F.when(
        F.length(secret) >= UNMISTAKABLE, F.replace(left, secret, F.lit(mark))).otherwise(
        F.regexp_replace(left, assigned(secret), F.lit("$1" + mark))))

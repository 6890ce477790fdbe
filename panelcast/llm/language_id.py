"""Language identification by word frequencies, backing off to character n-grams."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.sampling import bounded_sample_by
from panelcast.session import materialize, ship_package

WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 300_000


@dataclass
class LanguageModel:
    """Log frequencies per language of the commonest words and of character n-grams (1 to ``longest``)."""

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[str, list[float]]
    longest: int

    def word_scores(self, word: str) -> list[float]:
        """Per-language log frequency of a known word, else of its longest n-grams that are known."""
        if word in self.words:
            return self.words[word]
        padded = f" {word} "
        for n in range(self.longest, 0, -1):
            known = [self.grams[g] for g in (padded[i:i + n] for i in range(len(padded) - n + 1)) if g in self.grams]
            if known:
                return [sum(x) / len(known) for x in zip(*known)]
        return [0.0] * len(self.languages)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 5_000,
                       max_words: int = 50_000, max_grams: int = 100_000, longest: int = 4) -> LanguageModel:
    """Learn from labelled texts (rows with a null text or language are skipped).

    Fits on whole texts of about ``max_rows`` rows of each language, chosen by hash, so a rare language is learned
    however large the others are. Words and n-grams are counted on Spark; only the ``max_words`` and ``max_grams``
    that are commonest within some language reach the driver.
    """
    rows = labelled.select(F.col(text).alias("_text"), F.col(lang).alias("_lang")).dropna()
    rows = bounded_sample_by(rows, "_lang", ["_text"], max_rows, labelled.select(F.col(lang).alias("_lang")).dropna())
    words = (rows.select("_lang", F.explode(F.regexp_extract_all(F.lower("_text"), F.lit(r"\p{L}+"), F.lit(0))).alias("item"))
             .groupBy("_lang", "item").count())
    words, _ = materialize(words, labelled.sparkSession, "words")
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    cuts = [F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i, n=n: padded.substr(i, F.lit(n)))
            for n in range(1, longest + 1)]
    usable = [F.when(F.length(padded) >= n, c).otherwise(F.array().cast("array<string>")) for n, c in enumerate(cuts, 1)]
    grams = words.select("_lang", "count", F.explode(F.concat(*usable)).alias("item")).groupBy("_lang", "item").agg(
        F.sum("count").alias("count"))
    languages = sorted(r[0] for r in words.select("_lang").distinct().collect())
    return LanguageModel(languages, _frequencies(words, languages, max_words), _frequencies(grams, languages, max_grams), longest)


def _frequencies(counts: DataFrame, languages: list[str], most: int) -> dict[str, list[float]]:
    """Smoothed log frequency per language of the ``most`` items, seen at least twice, that make up the largest
    share of some language."""
    totals = {r[0]: r[1] for r in counts.groupBy("_lang").agg(F.sum("count")).collect()}
    if not totals:
        return {}
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    common = (counts.groupBy("item").agg(F.sum("count").alias("n"), F.max(F.col("count") / total[F.col("_lang")]).alias("share"),
                                         F.map_from_entries(F.collect_list(F.struct("_lang", "count"))).alias("by"))
              .filter("n > 1").orderBy(F.desc("share"), "item").limit(most))
    return {r["item"]: [math.log((r["by"].get(x, 0) + 0.1) / (totals.get(x, 0) + 1)) for x in languages]
            for r in common.toLocalIterator()}


def predict_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``key``, ``lang_pred``, ``score`` (0 to 1, its posterior).

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if the model knows no
    language; ties go to the first language in order. Repeated rows are all returned.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches):
        import numpy as np
        import pyarrow as pa

        known, size = shared.value, len(shared.value.languages)
        places: dict[str, int] = {}
        scores = np.zeros((CACHED_WORDS, size))

        def place(word):
            if word not in places:
                scores[len(places)] = known.word_scores(word)
                places[word] = len(places)
            return places[word]

        def judge(text):
            words = WORD.findall((text or "").lower())
            if not any(map(str.isalpha, words)) and not any(map(str.isalpha, "".join(words))):
                words = []  # number signs such as a raised 2 match too
            if not words or not size:
                return "und", 0.0
            total = np.zeros(size)
            for at in range(0, len(words), 100_000):
                if len(places) + 100_000 > CACHED_WORDS:
                    places.clear()
                total += scores[[place(w) for w in words[at:at + 100_000]]].sum(0)
            best = int(total.argmax())
            return known.languages[best], float(1 / np.exp(total - total[best]).sum())

        for batch in batches:
            found = [judge(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[key, "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")

"""Heuristic text quality: a threshold table compiled into one projection of SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
LETTERED = r"\p{L}[^\x20\x09-\x0D]*"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish, as they stand inside sentences.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "was", "for", "it", "on", "as", "by",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "zu", "im", "für", "auf", "nicht", "ein", "eine",
    "le", "la", "les", "des", "et", "est", "que", "une", "dans", "pour", "du", "un", "en", "sur", "qui",
    "el", "los", "las", "del", "y", "por", "con", "una", "se", "no", "es", "lo", "para",
]


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` lies between ``low`` and ``high`` (none: no limit)."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = [
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("worded_share", 0.8, None),
    Rule("stop_words", 2, None),
    Rule("exclaimed_share", None, 0.2),
    Rule("dup_line_share", None, 0.5),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.3),
]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Number of words inside a run of three words that the text holds at least twice."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def found(ordered):
        again = F.filter(ordered, lambda r, i: (F.get(ordered, i - 1)["run"] == r["run"])
                         | (F.get(ordered, i + 1)["run"] == r["run"]))
        return F.array_sort(F.transform(again, lambda r: r["at"]))

    def covered(starts):
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    placed = F.array_sort(F.transform(places, lambda i: F.struct(run(i).alias("run"), i.alias("at"))))
    none = F.lit(0).cast("long")
    return (F.when(F.size(words) < 4, none)
            .when(F.size(F.array_distinct(F.transform(places, run))) == F.size(words) - 2, none)
            .otherwise(_let(_let(placed, found), covered)))


def _count(items: Column, test) -> Column:
    return F.size(F.filter(items, test))


def quality_verdicts(docs: DataFrame, rules: list[Rule] | None = None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Measure every whole text and judge it by the threshold table.

    Words are separated by ASCII white space. Returns ``key``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word runs found at least twice; runs are
    compared by 64-bit hash), ``base_failed`` (under 50 words, or more than half of them
    repeated), ``kept``, ``failed_rules`` (the measures out of bounds) and each measure.
    A null or empty text has no words, fails and is returned; repeated and null keys are kept; other columns
    are not read, so their names cannot clash.
    """
    rules = RULES if rules is None else rules
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(key).alias("_key"), whole.alias("_text"),
        F.filter(F.split(whole, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, " \t\r\x0b\x0c", "")) > 0).alias("_lines"))
    plain = F.length(F.translate("_text", SYMBOLS, ""))
    counted = split.select(
        "_key", F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\r\x0b\x0c", "")).cast("long").alias("word_chars"),
        (F.length("_text") - plain).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.regexp_count("_text", F.lit(LETTERED)).alias("_worded"),
        F.size(F.array_intersect("_words", F.lit(STOP_WORDS))).alias("stop_words"),
        ((F.length("_text") - F.length(F.replace("_text", F.lit("!!"), F.lit("")))) / 2).alias("_exclaimed"),
        _count(F.col("_lines"), lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•")).alias("_bullets"),
        _count(F.col("_lines"), lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")).alias("_cut"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("_n_lines", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "worded_share": F.col("_worded") / words,
        "stop_words": F.col("stop_words"),
        "exclaimed_share": F.col("_exclaimed") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "bullet_line_share": F.col("_bullets") / lines,
        "ellipsis_line_share": F.col("_cut") / lines,
    }
    measured = counted.withColumns(measures)
    fails = [F.when((F.col(r.measure) < (r.low if r.low is not None else float("-inf")))
                    | (F.col(r.measure) > (r.high if r.high is not None else float("inf"))), F.lit(r.measure)) for r in rules]
    failed = F.array_compact(F.array(*fails)) if fails else F.array().cast("array<string>")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", base).withColumn("failed_rules", failed)
            .select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
                    "failed_rules", *measures))

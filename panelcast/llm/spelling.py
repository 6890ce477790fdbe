"""Spelling variants: words one letter apart, found by walking a distributed trie level by level."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import materialize, ship_package

#: Words with more letters are compared by the prints of their deletions, not by the trie.
DEEPEST = 40
#: Modulus and base of the polynomial prints of long words.
PRIME, BASE = (1 << 61) - 1, 1_000_003


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 1) -> DataFrame:
    """One row per word of every whole text: ``key``, ``word``.

    Words are unbroken runs of Latin letters (A to Z and U+00C0 to U+00FF) with at least
    ``shortest`` of them; only A to Z are lower-cased. A null or empty text has no words.
    """
    lowered = F.translate(F.col(text), ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(key), F.explode(runs).alias("word"))


def spelling_variants(spark: SparkSession, words: DataFrame, word: str = "word", shortest: int = 5, least: int = 3,
                      dominance: int = 2, deepest: int = DEEPEST) -> DataFrame:
    """Group the distinct words of a table that holds one row per occurrence by spelling.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other. A word's form is its commonest near word (ties: the first in code-point
    order) if that is at least ``dominance`` (at least 2) times as common; its root is where the forms
    lead in the end. Words of fewer than ``shortest`` letters or ``least`` occurrences
    are left out, as are nulls. Repeated rows are occurrences; an empty table gives an
    empty result; other columns are not read.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.
    """
    counted, _ = materialize(
        words.filter(F.length(word) >= shortest).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least), spark, "words")
    pairs = near_words(spark, counted.select("word"), deepest)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()
    sizes = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    nearest = both.join(sizes, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other"))).alias("top"))
    chosen = F.when(-F.col("top.rank") >= dominance * F.col("n"), F.col("top"))
    formed, _ = materialize(
        counted.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            chosen["other"].alias("form"), (-chosen["rank"]).alias("form_n")), spark, "forms")
    roots = _roots(spark, formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Follow each word's link to the end of its chain, doubling the distance in each step."""
    links, _ = materialize(links, spark, "roots")
    while True:
        above = links.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        further = links.join(above, F.col("root") == F.col("_at"), "left")
        links, _ = materialize(further.select("word", F.coalesce("_next", "root").alias("root"),
                                              F.col("_next").isNotNull().alias("moved")), spark, "roots")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def near_words(spark: SparkSession, words: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """All pairs ``word``, ``other`` of the distinct words that are one edit apart, in one direction at least.

    Every word is spelled into the trie twice, forwards and backwards, and an edit is
    sought only where it lies in the second half of the spelling. Searches therefore
    never start near a root, where every word would meet and every letter branches.

    The states are (word, position, node, edits). At each level they are joined with that level's
    edges: a state with one edit follows its next letter, a state without an edit (a
    word on its own path) replaces its letter by a later sibling; dropping a letter
    needs no edge. States that reach the end of a word are its neighbours. Nodes are named by a
    hash of their prefix, so pairs are verified once at the end.
    """
    size = F.length("word")
    least, longest = words.agg(F.coalesce(F.min(size), F.lit(0)), F.coalesce(F.max(size), F.lit(0))).first()
    half = F.floor(size / 2)
    spelled = F.explode(F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit("$")).alias("spelled"), half.alias("first")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit("$")).alias("spelled"), (size - half).alias("first"))))
    spellings, _ = materialize(words.filter(size <= deepest).select(spelled.alias("_s")).select("_s.*"), spark, "spellings")
    frontier, ended = None, []
    for level in range(least // 2, min(longest, deepest) + 1):
        frontier, _ = materialize(_next_level(spellings, frontier, level), spark, f"frontier-{level}")
        done = F.col("position") > F.length("spelled")
        ended.append(frontier.filter(done))
        frontier = frontier.filter(~done)
    pairs = words.select("word", F.col("word").alias("other")).limit(0)
    if ended:
        ends = spellings.select(F.xxhash64("spelled").alias("node"), F.col("spelled").alias("other"))
        found = reduce(DataFrame.unionByName, ended).join(ends, "node").filter(F.levenshtein("spelled", "other", 1) == 1)
        pairs = found.select(_letters("spelled").alias("word"), _letters("other").alias("other"))
    if longest > deepest:
        pairs = pairs.unionByName(_near_long_words(spark, words.filter(size >= deepest)))
    return pairs


def _letters(spelled: str) -> Column:
    """The word of a spelling, which has a mark at either end and may run backwards."""
    inner = F.col(spelled).substr(F.lit(2), F.length(spelled) - 2)
    return F.when(F.startswith(F.col(spelled), F.lit("<")), F.reverse(inner)).otherwise(inner)


def _next_level(spellings: DataFrame, frontier: DataFrame | None, level: int) -> DataFrame:
    """States one level down. ``position`` is the place of the next letter, counted from 1 with the leading mark."""
    letter = lambda at: F.substring("spelled", at, 1)
    here = spellings.filter((F.col("first") <= level) & (F.length("spelled") >= level + 2))
    node = F.xxhash64(F.substring("spelled", 1, level + 1)).alias("node")
    edges = here.select(node, letter(level + 2).alias("edge"), F.xxhash64(F.substring("spelled", 1, level + 2)).alias("child")).distinct()
    inside = here.filter(F.length("spelled") > level + 2)
    states = inside.select("spelled", F.lit(level + 2).alias("position"), node, F.lit(0).alias("edits"))
    dropped = inside.filter(letter(level + 2) != letter(level + 3))
    states = states.unionByName(dropped.select("spelled", F.lit(level + 3).alias("position"), node, F.lit(1).alias("edits")))
    if frontier is not None:
        states = states.unionByName(frontier)
    states = states.withColumn("letter", F.col("spelled").substr(F.col("position"), F.lit(1)))
    follows = F.when(F.col("edits") == 1, F.col("edge") == F.col("letter")).otherwise(F.col("edge") > F.col("letter"))
    return states.join(edges, "node").filter(follows).select(
        "spelled", (F.col("position") + 1).alias("position"), F.col("child").alias("node"), F.lit(1).alias("edits"))


def deletion_prints(word: str) -> list[int]:
    """A print of the word and of each string left when one letter is deleted, in linear time."""
    codes, power, after = [ord(c) for c in word], 1, [0]
    powers = []
    for code in reversed(codes):
        after.append((after[-1] + code * power) % PRIME)
        powers.append(power)
        power = power * BASE % PRIME
    after.reverse()
    prints, before = [after[0]], 0
    for i, code in enumerate(codes):
        prints.append((before * powers[len(codes) - 1 - i] + after[i + 1]) % PRIME)
        before = (before * BASE + code) % PRIME
    return prints


def _near_long_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Near pairs of very long words: those share a print after one deletion at most in each.

    Only the words' hashes are shuffled with the prints; pairs that share one are verified.
    """
    ship_package(spark)

    def prints(batches):
        import pyarrow as pa

        for batch in batches:
            for name, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = pa.array(sorted(set(deletion_prints(word))), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.int64()), own], names=["name", "print"])

    named = words.select(F.xxhash64("word").alias("name"), "word")
    marks, _ = materialize(named.mapInArrow(prints, "name long, print long"), spark, "long-words")
    shared = marks.join(marks.select(F.col("name").alias("other_name"), "print"), "print").filter("name < other_name")
    other = named.select(F.col("name").alias("other_name"), F.col("word").alias("other"))
    return (shared.select("name", "other_name").distinct().join(named, "name").join(other, "other_name")
            .filter(F.levenshtein("word", "other", 1) == 1).select("word", "other"))

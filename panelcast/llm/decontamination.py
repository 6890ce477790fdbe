"""Benchmark passages in training text, found by pigeonhole pieces and verified by edit distance."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ship_package

#: Chinese characters and kana, and the other scripts that put no spaces between words.
HAN = r"\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
UNSPACED = re.compile(rf"[{HAN}\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")


def plain_words(text: Column) -> Column:
    """Lower-cased letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def chance_bits(words: Column) -> Column:
    """How unlikely ``words`` are by chance: text holds them about once in 2 ** bits characters.

    A letter that follows others carries about 2 bits, a Chinese character or kana about 6.
    """
    return 2 * F.length(words) + 4 * F.length(F.regexp_replace(words, f"[^{HAN}]", ""))


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends with whole words; scripts without spaces have no such borders."""
    return all(" " in pair or len(pair) < 2 or UNSPACED.search(pair) is not None
               for pair in (text[max(0, start - 1):start + 1], text[end - 1:end + 1]))


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """Cut into ``errors + 1`` pieces (offset, piece): any match with that many edits holds one unchanged."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest_end(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    Myers' bit-parallel algorithm: one column of the distance table is two integers of differences.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    size, full, last = len(item), (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


def benchmark_hits(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", error_rate: float = 0.08,
                   min_chars: int = 40, min_bits: int = 30, block: int = 5_000) -> DataFrame:
    """Find every benchmark item that occurs in a document with at most ``error_rate`` of its characters edited.

    Both sides are compared as lower-cased words. An item with budget k is cut into k + 1
    pieces; one of them must occur unchanged in any match. All pieces are searched in one
    pass over each whole text, and the text around a hit is verified by edit distance.

    Items are read in blocks of about ``block`` and each block is held against all
    documents. Items under ``min_chars`` characters must occur unchanged and as whole words. Only those of them under
    ``min_bits`` of ``chance_bits``, null ones included, are skipped: at 30, text holds such words by chance more than
    once in a billion characters. Returns one row per document row and item: ``key``, ``item_id``, ``distance``, ``start`` and ``end`` (about
    where the best match lies in the compared text). Null texts have no hits.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id {items.schema[item_key].dataType.simpleString()}, " \
             "distance long, start long, end long"
    rows = docs.select(F.col(key).alias("_key"), plain_words(F.col(text)).alias("_words"))

    def hits(batches, match, ids):
        import pyarrow as pa

        names = [key, "item_id", "distance", "start", "end"]
        for batch in batches:
            found = [(row, i, *hit) for row, words in enumerate(batch.column("_words").to_pylist())
                     for i, hit in match(words).items()]
            row, item, *numbers = ([pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 5)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(ids).take(item), *numbers], names=names)

    found = spark.createDataFrame([], schema)
    for shared in _blocks(spark, items, item_key, item_text, min_chars, min_bits, block):
        found = found.unionByName(rows.mapInArrow(_with_matcher(hits, shared, error_rate, min_chars), schema))
    return found


def without_benchmarks(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", error_rate: float = 0.08,
                       min_chars: int = 40, min_bits: int = 30, block: int = 5_000) -> DataFrame:
    """The documents in which ``benchmark_hits`` finds nothing, with all their columns.

    Rows are judged where they are read, so null and repeated keys do no harm. An empty table stays empty.
    """
    words_column = "_words"
    while words_column in docs.columns:
        words_column = f"_{words_column}"

    def clean(batches, match, ids):
        import pyarrow as pa

        for batch in batches:
            keep = pa.array([not match(words) for words in batch.column(words_column).to_pylist()], pa.bool_())
            yield batch.drop_columns([words_column]).filter(keep)

    for shared in _blocks(spark, items, item_key, item_text, min_chars, min_bits, block):
        rows = docs.withColumn(words_column, plain_words(F.col(text)))
        docs = rows.mapInArrow(_with_matcher(clean, shared, error_rate, min_chars), docs.schema)
    return docs


def _blocks(spark: SparkSession, items: DataFrame, item_key: str, item_text: str, min_chars: int, min_bits: int,
            block: int):
    """Broadcast the usable items, about ``block`` at a time."""
    ship_package(spark)
    own = items.select(F.col(item_key).alias("item"), plain_words(F.col(item_text)).alias("words")).filter(
        (F.length("words") >= min_chars) | (chance_bits(F.col("words")) >= min_bits))
    blocks = -(-own.count() // block)
    for k in range(blocks):
        part = own.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).distinct().collect()
        if part:
            yield spark.sparkContext.broadcast([(r["item"], r["words"]) for r in part])


def _with_matcher(step, shared, error_rate: float, min_chars: int):
    """``step`` over Arrow batches, given the matcher of a block, built once per task, and the item ids."""
    def run(batches):
        items = shared.value
        small = (batch.slice(at, 512) for batch in batches for at in range(0, batch.num_rows, 512))
        yield from step(small, matcher([words for _, words in items], error_rate, min_chars), [i for i, _ in items])

    return run


def matcher(items: list[str], error_rate: float, min_chars: int = 0):
    """A function from a text to its matches: item number -> (distance, start, end).

    Items under ``min_chars`` match only unchanged and as whole words.
    """
    import ahocorasick

    budgets = [int(len(words) * error_rate) if len(words) >= min_chars else 0 for words in items]
    owners: dict[str, list[tuple[int, int]]] = {}
    for i, words in enumerate(items):
        for at, piece in pieces(words, budgets[i]):
            owners.setdefault(piece, []).append((i, at))
    tree = ahocorasick.Automaton()
    for piece, owned in owners.items():
        tree.add_word(piece, (len(piece), owned))
    tree.make_automaton()

    def match(text: str) -> dict[int, tuple[int, int, int]]:
        tried: dict[int, int] = {}
        best: dict[int, tuple[int, int, int]] = {}
        for last, (length, owned) in tree.iter(text):
            for i, at in owned:
                size, budget = len(items[i]), budgets[i]
                start = last + 1 - length - at
                if i in best and best[i][0] == 0 or i in tried and abs(start - tried[i]) <= budget:
                    continue
                if size < min_chars:
                    if stands_alone(text, start, last + 1):
                        best[i] = 0, start, last + 1
                    continue
                tried[i] = start
                low = max(0, start - 2 * budget)
                distance, end = nearest_end(items[i], text[low:start + size + 3 * budget])
                if distance <= budget and distance < best.get(i, (budget + 1,))[0]:
                    best[i] = distance, max(0, low + end - size), low + end
        return best

    return match

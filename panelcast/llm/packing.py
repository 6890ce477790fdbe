"""Fixed-length training sequences filled from several sources at set proportions."""

from __future__ import annotations

import os
import re
import zlib
from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import with_totals_before
from panelcast.session import materialize, ship_package

#: Words whose ids a worker remembers, in each of two generations.
CACHED_WORDS = 200_000
#: Bytes of text that a worker encodes at once.
BYTES_AT_ONCE = 4_000_000


class WordTokenizer:
    """Encodes columns of texts with a public tokenizer, each distinct word of a batch once.

    Tokenizers that drop white space encode each word on its own, so the ids of a text
    are those of its words in turn. Whether a tokenizer does so, whether signs after a
    letter start a new token, and whether A to Z may be lower-cased first, is tested
    once; tokenizers that keep white space encode whole texts. Special tokens that
    stand in a text get their own ids, as the tokenizer gives them.
    """

    def __init__(self, definition: str):
        import numpy as np
        from tokenizers import Tokenizer

        self.np = np
        self.encoder = Tokenizer.from_str(definition)
        self.type = "<u2" if self.encoder.get_vocab_size() <= 1 << 16 else "<u4"
        self.special = [t.content for t in self.encoder.get_added_tokens_decoder().values()]
        apart, one, two = (self._plain([t])[0] for t in ("no one's  \n here", "no one's", "here"))
        self.by_word = apart == one + two and self._plain([" \n "])[0] == b"" and not any(set(t) & {" ", "\n"} for t in self.special)
        joined = "it's 'x' (y2k), a.b\u0301.c z!"
        self.ends_words = self._plain([joined]) == self._plain([re.sub(r"([a-z])([^a-z\s\u0301])", r"\1 \2", joined)])
        spelled = " ".join([*ascii_uppercase, ascii_uppercase])
        self.ignores_case = self._plain([spelled]) == self._plain([spelled.lower()])
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.encoder.encode_batch_fast(texts, add_special_tokens=False)
        return [self.np.array(e.ids, dtype=self.type).tobytes() for e in found]

    def encode(self, texts, end_id: int):
        """The number of ids of each text of an Arrow column, and the packed ids, each text's ended by ``end_id``."""
        import pyarrow as pa
        import pyarrow.compute as pc

        np, texts = self.np, texts.fill_null("")
        if self.by_word:
            special = any(pc.any(pc.match_substring(texts, t, ignore_case=True)).as_py() for t in self.special)
            if self.ends_words and not special:
                texts = pc.replace_substring_regex(texts, r"(\pL)([^\pL\pM\s])", r"\1 \2")
            if self.ignores_case and not special:
                texts = pc.ascii_lower(texts)
            parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            ends, words = parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py(), parts.flatten().dictionary_encode()
            own, places = self._ids(words.dictionary.to_pylist()), words.indices.to_numpy()
        else:
            own, places = self._plain(texts.to_pylist()), np.arange(len(texts))
            ends = places + 1
        sizes = np.fromiter(map(len, own), "i8", len(own)) // np.dtype(self.type).itemsize
        firsts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        after = np.cumsum(lengths)
        taken = np.arange(lengths.sum(), dtype="i4")
        taken += np.repeat((firsts - after + lengths).astype("i4"), lengths)
        tokens = np.frombuffer(b"".join(own), self.type)[taken]
        stops = np.concatenate([[0], after])[ends]
        packed = np.insert(tokens, stops, end_id)
        offsets = np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])
        bounds = pa.py_buffer((offsets * packed.itemsize).astype("i4"))
        return pa.array(np.diff(offsets)), pa.Array.from_buffers(pa.binary(), len(stops), [None, bounds, pa.py_buffer(packed)])

    def _ids(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct words. Those not met for long are forgotten."""
        if len(self.known) > CACHED_WORDS:
            self.before, self.known = self.known, {}
        known, before = self.known, self.before
        known.update((w, before[w]) for w in words if w not in known and w in before)
        new = [w for w in words if w not in known]
        for at in range(0, len(new), 5_000):
            some = new[at:at + 5_000]
            known.update(zip(some, self._plain(some)))
        return [known[w] for w in words]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _slices(batch, column: int, most: int):
    """Cut an Arrow batch where the bytes of a text column reach ``most``; longer texts stand alone."""
    import pyarrow.compute as pc

    start, held = 0, 0
    for at, size in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        if at > start and held + size > most:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def tokenize(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Token ids of every whole text, stored once: ``_row``, ``key``, ``source``, ``doc_tokens``, ``ids``.

    ``ids`` holds packed little-endian unsigned ids (two bytes each for vocabularies of
    up to 65,536, else four), ended by ``end_id``. ``_row`` numbers rows, since keys may be null or repeated.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches):
        import pyarrow as pa

        tok = _tokenizer(shared.value)
        for batch in batches:
            for part in _slices(batch, 2, BYTES_AT_ONCE):
                counts, ids = tok.encode(part.column(2), end_id)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts, ids],
                                                 names=["_key", "_source", "doc_tokens", "ids"])

    rows = docs.select(F.col(key).alias("_key"), F.col(source).cast("string").alias("_source"),
                       F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"_key {kind}, _source string, doc_tokens long, ids binary")
    return materialize(encoded.withColumn("_row", F.monotonically_increasing_id()), spark, "tokens")[0]


def pack_mixture(spark: SparkSession, docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                 piece: int = 512, targets: dict[str, float] | None = None, key: str = "doc_id",
                 text: str = "text", source: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens by deficit round-robin over sources.

    Every source is a queue of pieces of at most ``piece`` tokens. In each round a queue
    earns ``window`` times its target share and sends pieces while its earnings last;
    what it has left over, or still lacks for its next piece, is carried to the next round. A backlogged
    queue therefore sends a piece in round ``ceil(tokens up to its end / earnings per
    round)``, which prefix sums give for all pieces at once: the deficits carry across
    windows and partitions without any task reading a whole queue. Sequences are cut
    from the rounds in order, so all are full but the last, and the tokens that a source has sent by
    any sequence stay within its share of one round plus one piece of the target.

    ``targets`` maps sources to weights; by default each source weighs what it holds of all tokens,
    so that all queues end together. With other targets a queue that ends early leaves
    its place to the rest. A source without a weight counts with its own tokens' share.

    Returns one row per piece: ``key``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of 32-bit little-endian ids), ``doc_tokens``, ``sequence_id``,
    ``offset`` (gapless from 0) and ``ids`` (array of ints). A null text is an empty document of one token,
    its end; null sources share one queue; an empty table gives no pieces.
    """
    stored = tokenize(spark, docs, tokenizer_file, end_id, key, text, source)
    queued = with_totals_before(
        spark, stored.select("_source", F.xxhash64("_row").alias("_turn"), "_row", "doc_tokens"),
        ["_source", "_turn", "_row"], {"doc_tokens": "_before"}, group="_source")
    totals = stored.groupBy(F.col("_source").alias("_name")).agg(F.sum("doc_tokens").alias("_held"))
    whole = stored.agg(F.sum("doc_tokens")).first()[0] or 1
    share = F.col("_held") / F.lit(float(whole))
    if targets:
        weights = F.create_map(*[F.lit(x) for item in targets.items() for x in (item[0], float(item[1]))])
        share = F.coalesce(F.try_element_at(weights, F.coalesce("_name", F.lit(""))), share)
    earned = totals.select("_name", (share * window).alias("_earned"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(piece).cast("long")))
    pieces = (queued.join(earned, F.col("_source").eqNullSafe(F.col("_name")))
              .select("_source", "_row", "_before", "_earned", "doc_tokens", start.alias("_start"))
              .withColumn("_length", F.least(F.lit(piece).cast("long"), F.col("doc_tokens") - F.col("_start")))
              .withColumn("_sent", F.col("_before") + F.col("_start") + F.col("_length"))
              .select(F.ceil(F.col("_sent") / F.col("_earned")).alias("_round"),
                      F.xxhash64("_source").alias("_queue"), "_sent", "_row", "_start", "_length"))
    line = with_totals_before(spark, pieces, ["_round", "_queue", "_sent", "_row"], {"_length": "_at"})
    return _cut(spark, stored, line, window, key)


def _cut(spark: SparkSession, stored: DataFrame, line: DataFrame, window: int, key: str) -> DataFrame:
    """Cut the line of pieces at multiples of ``window`` and attach each piece's ids."""
    per_doc = line.groupBy(F.col("_row").alias("_doc")).agg(
        F.sort_array(F.collect_list(F.struct("_start", "_length", "_at"))).alias("_pieces"))
    joined = (stored.join(per_doc, F.col("_row") == F.col("_doc"))
              .select("_key", "doc_tokens", "ids", F.col("_pieces._start").alias("s"),
                      F.col("_pieces._length").alias("n"), F.col("_pieces._at").alias("at")))

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        def rows(batch):
            columns = [batch.column(i).to_pylist() for i in range(1, 6)]
            for i, (tokens, ids, starts, lengths, places) in enumerate(zip(*columns)):
                ids = np.frombuffer(ids, dtype=f"<u{len(ids) // tokens}").astype("<u4")
                for s, n, at in zip(starts, lengths, places):
                    while n:
                        here = min(n, window - at % window)
                        own = ids[s:s + here]
                        yield i, s, here, zlib.crc32(own.tobytes()), tokens, at // window, at % window, own
                        s, n, at = s + here, n - here, at + here

        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                i, *numbers, ids = zip(*rows(part))
                ends = np.cumsum([0, *map(len, ids)]).astype("int32")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(i)), *[pa.array(x, pa.int64()) for x in numbers],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype("int32")))],
                    names=[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = joined.schema["_key"].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long, ids array<int>")

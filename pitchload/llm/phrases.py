"""Phrases whose words occur together more often than apart.

Texts are parsed into overlapping chunks whose ends their own words determine: wherever three
consecutive words hash to a trigger, one chunk ends with them and the next begins with them.
Equal passages give equal chunks, so a dictionary of distinct chunks with their frequencies
holds the whole corpus, and n-grams are counted once for each distinct chunk. Every word of a
text is owned by one chunk, and an n-gram counts where its first word is owned.

The dictionary is dealt into shards, which send what they count as sorted arrays of n-gram keys,
cut by key range. The tasks that add them up answer with the totals of the frequent ones. Single
words and pairs come first. Longer n-grams are only sent if all pairs in them are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchload.llm.repeats import SENT, dealt, grouped
from pitchload.llm.storage import stored, table
from pitchload.llm.text import Fingerprints, blocks, byte_fingerprints, bytes_of, mixed, word_bounds

LONGEST, OVERLAP = 4, 3
# One in so many windows of three words is a trigger.
TRIGGER = np.uint64(16)
BLOCK_BYTES, SHARD_BYTES, RANGE_BYTES = 2_000_000, 2_000_000, 8_000_000
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
SEPARATES = ENDS_PIECE | np.isin(np.arange(256), [9, 32])
_ENTRY = 18  # bytes of one count that is sent: key, second key, count


def is_trigger(words: Fingerprints) -> np.ndarray:
    """For each window of three words whether it ends a chunk."""
    return words.all_of(OVERLAP) % TRIGGER == 0


def parsed(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all texts, words joined by one space, and the text each comes from."""
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, first = word_bounds(data, offsets, SEPARATES)
    if not len(starts):
        return [], np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pieces = np.cumsum(ENDS_PIECE[data])[starts]
    begins = np.ones(len(starts) + 1, bool)  # where a piece begins, with the end of the last
    begins[1:-1] = (pieces[1:] != pieces[:-1]) | (owner[1:] != owner[:-1])
    piece_ends = np.flatnonzero(begins)[1:][np.cumsum(begins[:-1]) - 1]
    cuts = begins.copy()
    triggers = np.flatnonzero(is_trigger(Fingerprints(byte_fingerprints(data).of(starts, ends))))
    cuts[triggers[triggers + OVERLAP <= piece_ends[triggers]]] = True
    cuts = np.flatnonzero(cuts)
    sizes = ends - starts
    places = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.full(places[-1], 32, np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
    text, last = joined.tobytes(), np.minimum(cuts[1:] + OVERLAP, piece_ends[cuts[:-1]])
    last = np.where(begins[cuts[1:]], cuts[1:], last)
    return [text[a:b - 1] for a, b in zip(places[cuts[:-1]].tolist(), places[last].tolist())], owner[cuts[:-1]]


def chunks(docs: DataFrame) -> DataFrame:
    """Chunks of all texts with how often each occurs in a block of rows."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytes_of(batch.column("text"))
            for start, end in blocks(offsets, BLOCK_BYTES):
                bounds = offsets[start:end + 1]
                texts, owner = parsed(data[bounds[0]:bounds[-1]], bounds - bounds[0])
                found = pa.table({"lang": batch.column("lang").take(pa.array(owner + start)), "chunk": pa.array(texts, pa.binary())})
                counted = found.group_by(["lang", "chunk"]).aggregate([([], "count_all")]).select(["lang", "chunk", "count_all"])
                yield from counted.rename_columns(["lang", "chunk", "n"]).to_batches()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(parse, "lang string, chunk binary, n long")


class Counts:
    """The n-grams of one shard of the dictionary."""

    def __init__(self, shard: pa.Table):
        self.langs, self.chunks = shard["lang"].combine_chunks(), shard["chunk"].combine_chunks()
        self.data, offsets = bytes_of(self.chunks)
        self.starts, self.ends, first = word_bounds(self.data, offsets)
        self.owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.last = first[1:][self.owner]
        lang_data, lang_offsets = bytes_of(self.langs)
        lang = byte_fingerprints(lang_data).of(lang_offsets[:-1], lang_offsets[1:])[self.owner]
        # Two independent values for each word make a key of 80 bits.
        self.words = [Fingerprints(byte_fingerprints(data).of(self.starts, self.ends)) for data in (self.data, self.data ^ np.uint8(85))]
        self.lang = lang
        # A chunk that ends with a trigger leaves its last three words to the next one.
        at = first[1:] - OVERLAP
        able = np.flatnonzero(np.diff(first) > OVERLAP)
        follows = np.zeros(len(first) - 1, bool)
        follows[able] = is_trigger(self.words[0])[at[able]] if len(able) else False
        self.weight = np.repeat(shard["n"].to_numpy(), np.diff(first)).astype(np.uint64) * (np.arange(len(self.starts)) < (self.last - OVERLAP * follows[self.owner]))

    def positions(self, size: int, pairs: np.ndarray | None = None) -> np.ndarray:
        """Where n-grams of a size begin; with ``pairs`` only those whose pairs are all frequent."""
        fits = np.arange(len(self.starts)) + size <= self.last
        if pairs is not None:
            for step in range(size - 1):
                fits[:len(fits) - step] &= pairs[step:]
        return np.flatnonzero(fits)

    def distinct(self, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams in key order: both keys, weight and one position of each, and the
        entry of every position."""
        keys = [mixed(words.of(at, at + size) + self.lang[at] * np.uint64(2 * size + 1)) for words in self.words]
        order, starts, group = grouped(keys[0])
        some = order[starts]
        weight = np.add.reduceat(self.weight[at][order], starts) if len(order) else np.zeros(0, np.uint64)
        return keys[0][some], keys[1][some].astype(np.uint16), weight, at[some], group


def totals(sent: pa.Table, least: int) -> pa.Table:
    """Add up what all shards sent. Each entry is answered with twice its total, plus one for
    the entry that shall name the n-gram, or zero if the total is below ``least``."""
    sent = sent.sort_by([("shard", "ascending"), ("step", "ascending")])  # the same answers whenever a task runs again
    parts = [x.as_buffer() for x in sent["data"]]
    sizes = [len(x) // _ENTRY for x in parts]
    keys, seconds, counts = (np.concatenate([np.frombuffer(x, kind, n, at * n) for x, n in zip(parts, sizes)]) for kind, at in ((np.uint64, 0), (np.uint16, 8), (np.uint64, 10)))
    order, starts, group = grouped(keys, seconds)
    total = np.add.reduceat(counts[order], starts)
    answers = np.where(total >= least, 2 * total, 0)[group]
    named = order[starts]
    answers[named] |= answers[named] > 0
    data = [part.tobytes() for part in np.split(answers, np.cumsum(sizes)[:-1])]
    return sent.set_column(3, "data", pa.array(data, pa.binary()))


def answers_to(answers: pa.Table, size: int) -> np.ndarray:
    own = answers.filter(pc.equal(answers["step"], size)).sort_by("range")
    return np.frombuffer(b"".join(own["data"].to_pylist()), np.uint64)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """All phrases of up to four words that occur at least ``least`` times in a language, with
    their number of words and occurrences. The row without words counts all words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, ranges = 1 + size // SHARD_BYTES, 1 + size // RANGE_BYTES
    dealt_chunks = chunks(docs).withColumn("shard", F.pmod(F.xxhash64("lang", "chunk"), F.lit(shards))).repartition("shard")
    by_shard = dealt_chunks.groupBy("shard", "lang", "chunk").agg(F.sum("n").alias("n")).groupBy("shard")

    def send(own: Counts, shard: int, size: int, at: np.ndarray) -> pa.Table:
        return dealt(shard, ranges, size, *own.distinct(size, at)[:3])

    def send_short(shard: pa.Table) -> pa.Table:
        own = Counts(shard)
        return pa.concat_tables(send(own, shard["shard"][0].as_py(), n, own.positions(n)) for n in (1, 2))

    def frequent_pairs(own: Counts, answers: pa.Table) -> np.ndarray:
        at, pairs = own.positions(2), np.zeros(len(own.starts), bool)
        pairs[at] = answers_to(answers, 2)[own.distinct(2, at)[4]] > 0
        return pairs

    def send_long(shard: pa.Table, answers: pa.Table) -> pa.Table:
        own = Counts(shard)
        pairs = frequent_pairs(own, answers)
        return pa.concat_tables(send(own, shard["shard"][0].as_py(), n, own.positions(n, pairs)) for n in range(3, LONGEST + 1))

    def name(shard: pa.Table, answers: pa.Table) -> pa.Table:
        own, found = Counts(shard), []
        pairs, text = frequent_pairs(own, answers), own.data.tobytes()
        for n in range(1, LONGEST + 1):
            _, _, _, at, _ = own.distinct(n, own.positions(n, pairs if n > 2 else None))
            total = answers_to(answers, n)
            chosen = np.flatnonzero(total & np.uint64(1))
            at = at[chosen]
            found.append(pa.table({"lang": own.langs.take(pa.array(own.owner[at])), "phrase": pa.array([text[a:b].decode() for a, b in zip(own.starts[at], own.ends[at + n - 1])], pa.string()),
                                   "words": pa.array(np.full(len(at), n), pa.int32()), "f": pa.array((total[chosen] >> np.uint64(1)).astype(np.int64))}))
        words = pa.table({"lang": own.langs.take(pa.array(own.owner)), "f": pa.array(own.weight.astype(np.int64))}).group_by("lang").aggregate([("f", "sum")])
        found.append(pa.table({"lang": words["lang"], "phrase": pa.nulls(len(words), pa.string()), "words": pa.array(np.zeros(len(words)), pa.int32()), "f": words["f_sum"]}))
        return pa.concat_tables(found)

    def add_up(sent: pa.Table) -> pa.Table:
        return totals(sent, least)

    short = by_shard.applyInArrow(send_short, SENT).groupBy("range").applyInArrow(add_up, SENT).repartition("shard")
    long = by_shard.cogroup(short.groupBy("shard")).applyInArrow(send_long, SENT).groupBy("range").applyInArrow(add_up, SENT)
    return by_shard.cogroup(short.unionAll(long).groupBy("shard")).applyInArrow(name, "lang string, phrase string, words int, f long")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together.

    A phrase of two to four words that occurs ``a`` times is cut into two parts, which occur
    ``l`` and ``r`` times; its score, floor(2,000,000 a / (l + r)), is that of its weakest cut
    (of equal ones the first). A phrase is left out if a longer frequent one holds it and
    reaches ``covered`` percent of its occurrences. ``n`` counts all words of the language.

    Words end at spaces and tabs; no phrase crosses a line end or one of ``.,;:!?``. A to Z
    become lower case. Rows without a language count as ``und``, rows without text as empty.
    Other columns are ignored; repeated rows count again. An empty table gives no phrases.
    """
    found = stored(frequent_phrases(docs, least), "phrases")
    counts = found.filter("words > 0")
    phrases = counts.filter("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")  # products may pass 64 bits
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    longer = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = (scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))
    words = found.filter("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    return kept.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(table(spark, folder, "documents"))

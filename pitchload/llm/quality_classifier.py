"""Choosing the texts that most resemble a target by importance resampling.

Texts are modelled as bags of hashed n-grams: single tokens, and the threefold repetition of
one token. One model is fitted on a labelled target sample, the other on the raw text of the
whole corpus. The log ratio of the two, summed over a text, is its importance; adding Gumbel noise and
taking the top k draws k texts without replacement in proportion to it. The noise is fixed
by id and seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.storage import stored, table
from pitchload.llm.text import IS_SPACE, blocks, byte_fingerprints, bytes_of

BUCKETS = 2**20
#: Labelled rows used at most, half to fit the models and half to place the cut.
SAMPLE_ROWS = 20_000
#: A ratio counts, for or against a text, where the number of other labelled texts that hold
#: the n-gram is so many standard deviations away from what the target texts suggest. Names and
#: copied passages that the sample happens to hold or miss then say nothing.
DEVIATIONS = 4.0
BLOCK_BYTES = 1 << 20

_KIND = np.where(IS_SPACE, 0, np.where([chr(b).isalnum() or b > 127 for b in range(256)], 1, 2)).astype(np.int8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and where each text's begin. Tokens are runs of letters and
    digits or of other signs, case kept. A token that stands for the third time in a row
    goes to bucket 0, whichever it is."""
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    solid = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[solid], ends[solid]
    firsts = np.searchsorted(starts, offsets)
    names = byte_fingerprints(data).of(starts, ends)
    thrice = np.zeros(len(names), bool)
    thrice[2:] = (names[2:] == names[1:-1]) & (names[2:] == names[:-2])
    early = np.concatenate([firsts, firsts + 1])  # these follow fewer than two tokens of their own text
    thrice[early[early < len(names)]] = False
    return np.where(thrice, 0, (names >> np.uint64(44)).astype(np.int64)), firsts


def log_ratios(counts: DataFrame, good: int, other: int) -> np.ndarray:
    """Log ratio of the two models for each bucket, from its occurrences in the ``target``
    and in the ``raw`` text and from the labelled texts of either kind that hold it. Only
    the buckets that tell the two apart leave Spark."""
    sums = counts.agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).first()
    expected = F.col("raw") * ((sums.target or 0) / max(sums.raw or 0, 1))
    chance = F.col("good_texts") * (other / max(good, 1))
    telling = F.abs(F.col("other_texts") - chance) > DEVIATIONS * F.sqrt(chance + 1)
    ratio = F.log((F.col("target") + 1) / (expected + 1))
    found = counts.filter(telling).select("bucket", ratio.alias("ratio")).toPandas()
    ratios = np.zeros(BUCKETS)
    ratios[found["bucket"].to_numpy(np.int64)] = found["ratio"]
    return ratios


def importance(texts: pa.Array | pa.ChunkedArray, ratios: np.ndarray) -> np.ndarray:
    """Summed log ratio of each text; zero for a text without tokens."""
    data, offsets = bytes_of(texts)
    found = np.zeros(len(texts))
    for first, last in blocks(offsets, BLOCK_BYTES):
        own = offsets[first:last + 1]
        grams, firsts = features(data[own[0]:own[-1]], own - own[0])
        found[first:last] = np.diff(np.append(0.0, np.cumsum(ratios[grams]))[firsts])
    return found


def labelled_sample(labels: DataFrame, good: Column) -> DataFrame:
    """At most ``SAMPLE_ROWS`` labelled ids, the same at every run: ``labelled_id``,
    ``good`` and ``fits`` (used to fit the model, not to place the cut)."""
    rows = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(F.coalesce(good, F.lit(False))).alias("good"))
    order = F.xxhash64("labelled_id", F.lit(5))
    return rows.orderBy(order, "labelled_id").limit(SAMPLE_ROWS).withColumn("fits", F.pmod(F.xxhash64("labelled_id"), F.lit(2)) == 0)


def fitted(docs: DataFrame) -> np.ndarray:
    """Log ratios from all rows of ``text``, of which ``label`` marks the labelled ones:
    1 for the target, 0 for others, null for none."""
    names = ("target", "raw", "good_texts", "other_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, BUCKETS), np.int64)
        for batch in batches:
            data, offsets = bytes_of(batch["text"])
            label = batch["label"].fill_null(-1).to_numpy(zero_copy_only=False)
            for first, last in blocks(offsets, BLOCK_BYTES):
                own = offsets[first:last + 1]
                grams, firsts = features(data[own[0]:own[-1]], own - own[0])
                text = np.repeat(np.arange(last - first), np.diff(firsts))
                kind = label[first:last][text]
                total[0] += np.bincount(grams[kind == 1], minlength=BUCKETS)
                np.add.at(total[1], grams, 1)
                for row, value in ((2, 1), (3, 0)):
                    held = np.unique(text[kind == value] * BUCKETS + grams[kind == value]) % BUCKETS
                    np.add.at(total[row], held, 1)
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *total[:, seen])], ["bucket", *names])

    counts = stored(docs.mapInArrow(count, "bucket long, " + ", ".join(f"{n} long" for n in names)).groupBy("bucket")
                    .agg(*(F.sum(n).alias(n) for n in names)), "grams")
    sizes = docs.groupBy("label").count().filter("label is not null").collect()
    good, other = (sum(r["count"] for r in sizes if r["label"] == value) for value in (1, 0))
    return log_ratios(counts, good, other)


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The importance that parts good labelled texts from others with the fewest errors.
    Both kinds have equal weight in total, but losing a good text counts three times."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    lost, caught = np.append(0, np.cumsum(good)) / good.sum(), np.append(0, np.cumsum(~good)) / (~good).sum()
    at = int(np.argmax(caught - 3 * lost))
    if at in (0, len(scores)):
        return -np.inf if at == 0 else np.inf
    return float(scores[at - 1] + scores[at]) / 2


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column. Each pass counts 4,096 equal slices of the range
    that still holds it, so no sort of all rows and no large result is needed."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while k > 0 and low is not None and low < high:
        width = (high - low) / 4096
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        for row in df.filter(F.col(column).between(low, high)).groupBy(slot.alias("slot")).agg(
                F.count("*").alias("n"), F.min(column).alias("least"), F.max(column).alias("most")).orderBy(F.desc("slot")).collect():
            if row.n >= k:
                if (row.least, row.most) == (low, high):
                    return low
                low, high = row.least, row.most
                break
            k -= row.n
    return np.inf if k <= 0 or low is None else low


def with_importance(docs: DataFrame, ratios) -> DataFrame:
    """Add ``importance`` to every row, without moving any."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(importance(pa.array(texts, pa.large_string()), ratios.value))

    return docs.withColumn("importance", score(F.coalesce("text", F.lit(""))))


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def resampled(docs: DataFrame, labels: DataFrame, good: Column, seed: int = 11) -> DataFrame:
    """Fit both models and draw the sample. Returns ``doc_id``, ``text_hash``, ``importance``,
    ``draw`` (with noise) and ``kept`` of all rows.

    k is the number of texts on the good side of the cut that held-out labels place. A null
    text has importance zero. Without labels of both kinds every row is kept. Rows that
    share an id share its noise; without an id, the text decides on it. Other columns are
    ignored.
    """
    sample = labelled_sample(labels, good)
    marked = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"), "left")
    ratios = docs.sparkSession.sparkContext.broadcast(fitted(marked.select("text", F.when(F.col("fits"), F.col("good").cast("int")).alias("label"))))
    even = (F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed)), F.lit(2**40)) + 0.5) / 2**40
    scores = stored(with_importance(marked, ratios).drop("text").withColumn("draw", F.col("importance") - F.log(-F.log(even))), "importance")
    held_out = scores.filter("not fits").select("importance", "good").toPandas()  # at most SAMPLE_ROWS ids
    cut = best_cut(held_out["importance"].to_numpy(float), held_out["good"].to_numpy(bool))
    least = -np.inf if cut == -np.inf else kth_largest(scores, "draw", scores.filter(F.col("importance") >= cut).count())
    return scores.select("doc_id", "text_hash", "importance", "draw", (F.col("draw") >= float(least)).alias("kept"))


def is_good() -> Column:
    """Labels that make a target text: of good quality and not toxic."""
    return (F.col("quality") == 1) & (F.col("toxic") == 0)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the target of good, harmless text, and whether it is drawn."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "labels"), is_good()).drop("text_hash")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are drawn, with all their columns. Rows with one id or none are
    told apart by their text."""
    drawn = resampled(docs, labels, is_good()).filter("kept").select(F.col("doc_id").alias("drawn_id"), F.col("text_hash").alias("drawn_text")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_hash().alias("text_hash"))
    return rows.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (F.col("text_hash") == F.col("drawn_text")), "left_semi").select("row.*")

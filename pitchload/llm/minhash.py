"""Grouping texts whose sets of word shingles overlap strongly.

One hash deals the shingles of a text into bins, and the least one of each bin is its sign. An
empty bin copies a full one that only the bin's number and the attempt choose, so similar texts
still agree bin by bin. Bins are read in bands; texts that agree in a whole band share a bucket.

In each bucket all texts are compared with a single one of them, over their full sets, so a
bucket gives no more pairs than it has texts. That joins nearly all groups. Only where a bucket
still holds separate groups, its texts are also compared with each other, in units of bounded
size that return one link for each two groups they join. No link is lost to either step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pitchload.llm.components import components
from pitchload.llm.storage import stored, table
from pitchload.llm.text import Fingerprints, blocks, byte_fingerprints, bytes_of, mixed, word_bounds

# 40 bands of 6 bins: two sets that share 85 % miss each other in all bands 6 times in 10^9.
BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
BLOCK_BYTES, UNIT_SHINGLES = 1_000_000, 500_000
#: Most bits of the field that tells which texts to read again: 32 MB.
FIELD_BITS = 2**28
BANDED = "doc_id long, row_a long, row_b long, n_shingles long, key_a long, key_b long, bands array<long>"
_FACTORS = np.random.default_rng(11).integers(1, 2**63, BAND_BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.
    A to Z become lower case. Fewer words than a shingle count as one."""
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, first = word_bounds(data, offsets)
    words = Fingerprints(byte_fingerprints(data).of(starts, ends))
    counts = np.diff(first)
    sizes = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), sizes)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    hashes = words.of(begin, np.minimum(begin + shingle, first[owner + 1]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


@lru_cache(maxsize=4096)
def donors(attempt: int) -> np.ndarray:
    """For every bin, the one that it copies from at an attempt, if that one is full."""
    return np.random.default_rng([5, attempt]).integers(0, BINS, BINS)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The signs of all bins for each set; no set may be empty."""
    signs, full = np.zeros((len(first) - 1, BINS), np.uint64), np.zeros((len(first) - 1, BINS), bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    least = np.ones(len(hashes), bool)  # hashes ascend, and so do their bins
    least[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    signs[owner[least], bins[least]] = hashes[least]
    full[owner[least], bins[least]] = True
    rows, empty = np.nonzero(~full)
    attempt = 0
    while len(rows):
        donor = donors(attempt)[empty]
        found = full[rows, donor]
        signs[rows[found], empty[found]] = signs[rows[found], donor[found]]
        rows, empty, attempt = rows[~found], empty[~found], attempt + 1
    return signs


def band_keys(signs: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    return mixed((signs.reshape(-1, BANDS, BAND_BINS) * _FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def set_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each set's values modulo 2^64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def least_size(percent: int) -> int:
    """The smallest set that can reach the percentage with a different one."""
    return -(-percent // (100 - percent))


def in_blocks(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in blocks of bounded size with the shingle sets of their texts."""
    for batch in batches:
        data, offsets = bytes_of(batch.column("text"))
        for start, end in blocks(offsets, BLOCK_BYTES):
            bounds = offsets[start:end + 1]
            yield batch.slice(start, end - start), *shingle_sets(data[bounds[0]:bounds[-1]], bounds - bounds[0], shingle)


def with_bands(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Size, 128-bit key and band keys of every text's shingle set."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, first in in_blocks(batches, shingle):
            sizes = np.diff(first)
            keys = [set_sums(mixed(hashes ^ np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            able = sizes >= least_size(percent)
            bands = band_keys(signatures(hashes[np.repeat(able, sizes)], np.concatenate([[0], np.cumsum(sizes[able])])))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(able * BANDS)]), pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "row_a", "row_b")), pa.array(sizes, pa.int64()), *map(pa.array, keys), lists],
                                             ["doc_id", "row_a", "row_b", "n_shingles", "key_a", "key_b", "bands"])

    return rows.mapInArrow(banded, BANDED)


def with_sets(rows: DataFrame, shingle: int) -> DataFrame:
    """The shingle set of each ``node``'s text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, first in in_blocks(batches, shingle):
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["node", "shingles"])

    return rows.select("node", "text").mapInArrow(sets, "node long, shingles binary")


def probable(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows whose hash ``key`` is wanted, and few others, without moving any row.

    One bit stands for each wanted key, in a field of bounded size that grows with their number.
    Beyond that size more other rows pass, so a join still has to decide.
    """
    size = min(FIELD_BITS, 1 << max(15, (16 * wanted.count()).bit_length()))
    place = F.pmod(key, F.lit(size)) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    field = np.zeros((size >> 15, 4096), np.uint8)  # Spark keeps 32,768 bits in each part
    for row in parts.toLocalIterator():
        field[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(field.ravel())

    @F.pandas_udf(BooleanType())
    def held(keys: pd.Series) -> pd.Series:
        at = keys.to_numpy(np.int64) & (size - 1)
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return rows.filter(held(key))


def joining_links(nodes: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups, enough to join all groups that have one."""
    sizes = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    owners, begins = owner[order], np.searchsorted(hashes, hashes, "left", sorter=order)
    ends = np.searchsorted(hashes, hashes, "right", sorter=order)
    links, groups, first = [], groups.copy(), np.cumsum(sizes) - sizes
    names, members = np.unique(groups, return_counts=True)
    for i in np.flatnonzero(groups != names[members.argmax()]):  # a link between groups has an end outside the largest
        begin, end = begins[first[i]:first[i] + sizes[i]], ends[first[i]:first[i] + sizes[i]]
        spans = end - begin
        shared = np.bincount(owners[np.arange(spans.sum()) + np.repeat(begin - np.cumsum(spans) + spans, spans)], minlength=len(sets))
        near = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (groups != groups[i])
        for group in np.unique(groups[near]):
            links.append((nodes[i], nodes[near & (groups == group)][0]))
            groups[groups == group] = groups[i]
    return links


def comparable(percent: int) -> Column:
    """Whether a text's set is near enough in size to that of its bucket's center."""
    small, large = F.least("n_shingles", "center_size"), F.greatest("n_shingles", "center_size")
    return (F.col("node") != F.col("center")) & (100 * small >= percent * large)


def star_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare every text with the one that stands for its bucket, over their full sets."""
    @F.pandas_udf(BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        both = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(left, right)]
        shared, sizes = np.array(both, np.int64), (left.str.len() + right.str.len()).to_numpy(np.int64) // 8
        return pd.Series(100 * shared >= percent * (sizes - shared))

    pairs = members.filter(comparable(percent)).select("node", "center").distinct()
    return (pairs.join(sets.withColumnRenamed("shingles", "own"), "node")
            .join(sets.select(F.col("node").alias("center"), F.col("shingles").alias("other")), "center")
            .filter(similar("own", "other")).select(F.col("node").alias("a"), F.col("center").alias("b")))


def remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of one bucket that the comparison with its center left apart."""
    others = (members.filter("node != center")
              .join(groups, "node", "left").select("key", "node", "n_shingles", F.coalesce("root", "node").alias("group")))
    unsettled = (others.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n_shingles").alias("total"),
                                           F.bit_xor(F.xxhash64("node")).alias("texts"))
                 .filter("low < high").groupBy("texts", "total").agg(F.min("key").alias("key"))  # buckets of the same texts count once
                 .select("key", "total", (1 + F.floor(F.col("total") / UNIT_SHINGLES)).alias("parts")))
    cells = 1 + (unsettled.agg(F.sum(F.col("total") * F.col("parts"))).first()[0] or 0) // (4 * UNIT_SHINGLES)
    part = F.pmod(F.xxhash64("node"), "parts")
    # A large bucket is cut into parts, and each two of them meet in one unit.
    units = (others.join(unsettled, "key").withColumn("part", part)
             .withColumn("other", F.explode(F.expr("filter(sequence(0L, parts - 1), x -> parts = 1 OR x <> part)")))
             .select("node", "group", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("unit")))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, unit in cell.groupby("unit", sort=False):
            found += joining_links(unit["node"].to_numpy(), unit["group"].to_numpy(), [np.frombuffer(s, np.uint64) for s in unit["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return units.join(sets, "node").groupBy(F.pmod("unit", F.lit(cells))).applyInPandas(link, "a long, b long")


def group_similar_sets(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """Size of every text's shingle set (``n_shingles``) and its group: ``component_id`` is the
    smallest id that links reach. Two texts are linked if their shared shingles make up at
    least ``percent`` of all that either has.

    A null or wordless text has an empty set and is alone. A null id belongs to its group but
    never names it, unless the group has no other. Rows with equal sets form one group,
    repeated rows included. Other columns are ignored; an empty table gives an empty one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("row_b"))
    texts = stored(with_bands(rows, shingle, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    # One text of each set stands for all, and takes its bands along.
    one = F.min_by(F.struct("row_a", "row_b", "n_shingles", "bands"), "row")
    classes = stored(texts.filter("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), one.alias("one"))
                     .select("key_a", "key_b", "node", "first", "one.*"), "shingle-sets")
    banded = classes.select("node", "n_shingles", F.explode("bands").alias("key"))
    buckets = stored(banded.groupBy("key").agg(F.min("node").alias("center"), F.min_by("n_shingles", "node").alias("center_size"), F.count("*").alias("texts"))
                     .filter("texts > 1").drop("texts"), "buckets")
    members = stored(banded.join(buckets, "key"), "buckets")
    # Only texts that share a bucket are read again.
    wanted = stored(classes.select("node", "row_a", "row_b").join(members.select("node").distinct(), "node", "left_semi"), "buckets")
    sets = with_sets(probable(rows, wanted, "row_a").join(wanted, ["row_a", "row_b"]), shingle)
    if not texts.groupBy("row_a", "row_b").count().filter("count > 1").isEmpty():
        sets = sets.dropDuplicates(["node"])  # rows that are equal throughout give one set
    sets = stored(sets, "shingle-sets")
    groups = stored(components(star_links(members, sets, percent)), "groups")
    more = stored(remaining_links(members, groups, sets, percent), "links")
    if not more.isEmpty():
        groups = components(more.unionAll(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    rooted = classes.select("key_a", "key_b", "node", "first").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("key_a", "key_b", "component_id")
    return (texts.filter("n_shingles > 0").join(named, ["key_a", "key_b"]).select("doc_id", "n_shingles", "component_id")
            .unionAll(texts.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared three-word shingles; the smallest id of each stays."""
    found = group_similar_sets(table(spark, folder, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))

"""Finding documents that hold test items of a benchmark, also with their parts reordered.

Document and item are compared by greedy string tiling. Rolling fingerprints (Karp-Rabin)
find all stretches of a few words that both hold. The longest match that no earlier one
overlaps is marked again and again; the marked share of the item is its coverage. The order
of the matches does not matter.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.storage import table
from pitchload.llm.text import Fingerprints, blocks, byte_fingerprints, bytes_of, word_bounds

BLOCK_BYTES = 1 << 20
#: Items are sent to the tasks in sets of this size at most; each set is one pass over the documents.
SET_BYTES = 32_000_000

_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[_SIGNS] = ord(" ")


def words_of(column: pa.Array, first: int, last: int, whole: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, without case and punctuation, and where each row's begin."""
    data, offsets = whole
    own = offsets[first:last + 1]
    data = _LOWER[data[own[0]:own[-1]]]
    starts, ends, firsts = word_bounds(data, own - own[0])
    return byte_fingerprints(data).of(starts, ends), firsts


def seeds(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all stretches of ``length`` words within one text, and their starts."""
    prints = Fingerprints(words).all_of(length)
    starts = np.arange(len(prints))
    inside = np.repeat(firsts[1:], np.diff(firsts))[:len(prints)] - starts >= length
    return prints[inside], starts[inside]


def tiled(hits: list[tuple[int, int]], length: int) -> int:
    """Words of the item that tiles cover, given the starts (in the text, in the item) of all
    common stretches of ``length`` words."""
    known, runs = set(hits), []
    for at, to in hits:
        if (at - 1, to - 1) not in known:
            size = length
            while (at + size - length + 1, to + size - length + 1) in known:
                size += 1
            runs.append((-size, at, to))
    heapq.heapify(runs)
    text: set[int] = set()
    item: set[int] = set()
    while runs:
        size, at, to = heapq.heappop(runs)
        free = [at + k not in text and to + k not in item for k in range(-size)]
        if all(free):
            text.update(range(at, at - size))
            item.update(range(to, to - size))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):  # what an earlier tile left of the match
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= length:
                    heapq.heappush(runs, (start - k, at + start, to + start))
                start = None
    return len(item)


class ItemSet:
    """Seeds of some benchmark items, sorted for look-up."""

    def __init__(self, items: list[tuple[int, str]], length: int):
        self.ids, self.length = [i for i, _ in items], length
        texts = pa.array([t for _, t in items], pa.large_string())
        words, self.firsts = words_of(texts, 0, len(items), bytes_of(texts))
        prints, starts = seeds(words, self.firsts, length)
        order = np.argsort(prints, kind="stable")
        self.prints, self.starts = prints[order], starts[order]
        self.maybe = np.zeros(2**20, bool)
        self.maybe[prints >> np.uint64(44)] = True

    def coverage(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, float]]:
        """Row, item and coverage wherever that is ``least`` or more."""
        whole = bytes_of(texts)
        for first, last in blocks(whole[1], BLOCK_BYTES):
            words, firsts = words_of(texts, first, last, whole)
            prints, starts = seeds(words, firsts, self.length)
            likely = self.maybe[prints >> np.uint64(44)]
            prints, starts = prints[likely], starts[likely]
            left, right = (np.searchsorted(self.prints, prints, side) for side in ("left", "right"))
            hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
            for k in np.flatnonzero(right > left):
                row = int(np.searchsorted(firsts, starts[k], "right")) - 1
                for to in self.starts[left[k]:right[k]].tolist():
                    hits[row, int(np.searchsorted(self.firsts, to, "right")) - 1].append((int(starts[k]), to))
            for (row, item), own in hits.items():
                share = tiled(own, self.length) / int(self.firsts[item + 1] - self.firsts[item])
                if share >= least:
                    yield first + row, self.ids[item], share


def item_sets(items: DataFrame, length: int) -> Iterator[ItemSet]:
    """All items, a bounded set at a time."""
    held, size = [], 0
    for row in items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text.encode())
        if size > SET_BYTES:
            yield ItemSet(held, length)
            held, size = [], 0
    yield ItemSet(held, length)


def leaked_items(docs: DataFrame, items: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` and ``coverage`` where tiles of at least ``length`` words
    cover the share ``least`` of an item's words.

    Case and punctuation are ignored. An item with fewer than ``length`` words, or a null
    text on either side, matches nothing. Repeated rows each give their pairs; other columns
    are ignored; without documents or items there are no pairs.
    """
    found = None
    for own in item_sets(items, length):
        shared = docs.sparkSession.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = list(shared.value.coverage(batch["text"], least))
                rows, ids, shares = zip(*pairs) if pairs else ((), (), ())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64())],
                                                 ["doc_id", "item_id", "coverage"])

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        pairs = texts.mapInArrow(search, "doc_id long, item_id long, coverage double")
        found = pairs if found is None else found.unionAll(pairs)
    return found


def documents_with_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item that they hold."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def holds_none(shared: Broadcast, least: float) -> Column:
    """Whether ``text`` holds less than the share ``least`` of every item of a set."""
    @F.pandas_udf("boolean")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            clean = np.ones(len(texts), bool)
            clean[[row for row, _, _ in shared.value.coverage(pa.array(texts, pa.large_string()), least)]] = False
            yield pd.Series(clean)

    return search(F.coalesce("text", F.lit("")))


def clean_documents(docs: DataFrame, items: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no test item, with all their columns. Each row is judged by
    its own text, whatever its id."""
    for own in item_sets(items, length):
        docs = docs.filter(holds_none(docs.sparkSession.sparkContext.broadcast(own), least))
    return docs

"""Removing byte strings that occur more than once anywhere in a corpus.

Every shard sorts the suffixes of its open text in a suffix array (Larsson-Sadakane: the
order by the first 8 bytes is refined by doubling, only where suffixes still tie) and
measures the common prefixes of neighbours (Kasai's rule, with all direct comparisons
made at once). Neighbours that share ``length`` bytes are repeats within the shard.
Shards are then merged by looking up each other's windows in sorted order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.repeats import Windows, mark_repeats
from pitchload.llm.storage import table
from pitchload.llm.text import byte_fingerprints, bytes_of, mixed

#: Bytes of the strings of which each window takes the one with the least hash as anchor.
ANCHOR_BYTES = 32
#: A column of text in a task holds fewer than 2^31 bytes.
_PLACE_BITS = 31


def _first_eight(data: np.ndarray) -> np.ndarray:
    """The next eight bytes at every position as one number, with zeros past the end."""
    value, width = data.astype(np.uint64), 1
    while width < 8:
        after = np.zeros_like(value)
        after[:-width or None] = value[width:]
        value, width = value << np.uint64(8 * width) | after, 2 * width
    return value


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the place of every suffix in it."""
    size = len(data)
    value = _first_eight(data)
    order = np.argsort(value)
    value = value[order]
    slots, depth, rank = np.arange(size), 8, np.zeros(size, np.int64)
    tied = slots
    while len(tied):
        new = np.ones(len(tied), bool)
        new[1:] = value[1:] != value[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(tied))
        # A suffix is ranked by the first slot of those that it still ties with.
        rank[order[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        open_suffixes = order[tied]
        after = open_suffixes + depth
        next_rank = np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        value = rank[open_suffixes] << 32 | next_rank
        by_value = np.argsort(value)
        order[tied], value = open_suffixes[by_value], value[by_value]
        depth *= 2
    return order, rank


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix, by start, shares with the one before it in sorted order.

    If a suffix and its neighbour both go on from the suffixes one byte earlier, they
    share one byte less than those. Only the others are compared, eight bytes a step.
    """
    size = len(data)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (before[1:] > 0)
    follows[1:] &= data[before[1:] - 1] == data[:-1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    value = _first_eight(data)
    live = np.flatnonzero(before[heads] >= 0)
    while len(live):
        left, right = heads[live] + shared[live], before[heads[live]] + shared[live]
        inside = np.maximum(left, right) + 8 <= size
        same = inside & (value[np.minimum(left, size - 1)] == value[np.minimum(right, size - 1)])
        shared[live[same]] += 8
        ended = live[~same]
        for _ in range(8):
            left, right = heads[ended] + shared[ended], before[heads[ended]] + shared[ended]
            inside = np.maximum(left, right) < size
            ended = ended[inside]
            ended = ended[data[left[inside]] == data[right[inside]]]
            shared[ended] += 1
        live = live[same]
    ends = heads + shared
    return np.maximum(ends[np.cumsum(~follows) - 1] - np.arange(size), 0)


def repeated_within(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows, given by ascending start, another of them equals."""
    if not len(positions):
        return np.zeros(0, bool)
    breaks = np.flatnonzero(np.diff(positions) > 1) + 1
    firsts, lasts = positions[np.r_[0, breaks]], positions[np.r_[breaks - 1, -1]]
    sizes = lasts - firsts + length
    offsets = np.cumsum(sizes) - sizes
    own = data[np.arange(sizes.sum()) + np.repeat(firsts - offsets, sizes)]
    starts = positions + np.repeat(offsets - firsts, lasts - firsts + 1)
    order, _ = suffix_array(own)
    is_window = np.zeros(len(own), bool)
    is_window[starts] = True
    # Suffixes that are no windows may stand between two equal windows.
    equal = common_prefixes(own, order)[order] >= length
    group = np.cumsum(~equal)
    windows = np.bincount(group, weights=is_window[order])
    found = np.zeros(len(own), bool)
    found[order] = windows[group] > 1
    return found[starts]


def byte_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> Windows:
    """Windows of ``length`` bytes that lie within one text, anchored at the string with
    the least hash in them."""
    prints = byte_fingerprints(data)
    inside = np.arange(len(data))
    inside = inside[np.repeat(offsets[1:], np.diff(offsets)) - inside >= length]
    if not len(inside):
        none = np.zeros(0, np.uint64)
        return Windows(np.zeros(0, np.int64), np.zeros(0, np.int64), none, none, none, lambda p: none)
    hashes = prints.all_of(ANCHOR_BYTES)
    best = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    anchors = (best[inside] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(anchors) != 0)
    starts = np.flatnonzero(new)
    low, high = inside[starts], inside[np.append(starts[1:], len(inside)) - 1] + 1
    content = prints.of(low, high + length - 1)
    # Anchors are the least hashes, so they are spread again before ranges of them are dealt out.
    return Windows(low, high, mixed(hashes[anchors[starts]]), mixed(content ^ (anchors[starts] - low).astype(np.uint64)),
                   np.zeros(len(low), np.uint64), lambda at: prints.of(at, at + length))


def remove_repeated_bytes(df: DataFrame, length: int = 200, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts
    anywhere else in the corpus, the same text included.

    Returns for each row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    stretches removed) and ``kept``, the remaining bytes, which may cut a character.
    Strings never cross texts and are judged on the input. A null text counts as empty;
    repeated rows are copies of each other, whatever their ids; columns beside id and text
    are ignored; an empty table gives an empty one.
    """
    docs = df.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))

    def windows(shard: pa.Table) -> Windows:
        return byte_windows(*bytes_of(shard["text"]), length)

    def repeats(shard: pa.Table, positions: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return repeated_within(bytes_of(shard["text"])[0], positions, length)

    def finish(shard: pa.Table, repeated: np.ndarray) -> pa.Table:
        data, offsets = bytes_of(shard["text"])
        place = np.arange(len(data))
        last = np.full(len(data), -length)
        last[:len(repeated)] = np.where(repeated[:len(data)], place[:len(repeated)], -length)
        removed = place - np.maximum.accumulate(last) < length
        first = removed.copy()
        first[1:] &= ~removed[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        first[inner] = removed[inner]
        count = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
        gone = count(removed)
        kept = np.append(0, np.cumsum(np.diff(offsets) - gone))
        return pa.table({
            "id": shard["id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(gone),
            "n_spans": pa.array(count(first)),
            "kept": pa.Array.from_buffers(pa.large_binary(), len(gone), [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])]).cast(pa.binary()),
        })

    kind = docs.schema["id"].dataType.simpleString()
    found = mark_repeats(docs, "id", "text", windows, finish, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary",
                         by_owner=False, repeats_within=repeats)
    return found.withColumnRenamed("id", id_column)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removing strings of 200 bytes that occur elsewhere: what went, and
    the SHA-256 of what is left."""
    found = remove_repeated_bytes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Removing passages of words that an earlier document already holds.

Texts are recompressed in rounds: first each run of one word becomes a symbol, then
neighbouring symbols of which the left belongs to one half of all names and the right to
the other become one symbol. A name is the hash of what the symbol stands for, so every
task gives equal passages equal symbols in their interior without a shared dictionary.
The longest symbol that a window of words fixes by itself is its anchor: windows are only
compared where such a high-level symbol occurs in several documents, and fingerprints of
the words verify them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.repeats import Windows, mark_repeats
from pitchload.llm.storage import table
from pitchload.llm.text import Fingerprints, byte_fingerprints, bytes_of, mixed, word_bounds

PAIR_ROUNDS = 2


def symbols(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Recompress word names. Returns each symbol's name and word count, and the first and
    last word that decide on it. ``edges`` marks the first word of every text."""
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | edges[1:]
    start = np.flatnonzero(new)
    size = np.diff(start, append=len(words))
    # A run ends where another word stands, so its neighbours decide on it too.
    name, first, last, edge = mixed(words[start] + size.astype(np.uint64)), start - 1, start + size, edges[start]
    for turn in range(PAIR_ROUNDS):
        left = mixed(name + np.uint64(turn + 1)) & np.uint64(1) == 0
        joins = np.zeros(len(name), bool)
        joins[:-1] = left[:-1] & ~left[1:] & ~edge[1:]
        joined = np.zeros(len(name), bool)
        joined[1:] = joins[:-1]
        # A left symbol stays single because of what follows it, a right one because of what
        # precedes it, and a pair needs both of its parts.
        other = np.arange(len(name)) + np.where(left, 1, -1)
        ahead, behind = np.append(np.append(first, len(words)), -1)[other], np.append(np.append(last, len(words)), -1)[other]
        first, last, pairs = np.minimum(first, ahead), np.maximum(last, behind), np.flatnonzero(joins)
        name, size = name.copy(), size.copy()
        name[pairs] = mixed(name[pairs] * np.uint64(3) + name[pairs + 1])
        size[pairs] += size[pairs + 1]
        name, size, first, last, edge = (x[~joined] for x in (name, size, first, last, edge))
    return name, size, first, last


def word_windows(words: np.ndarray, firsts: np.ndarray, owners: np.ndarray, length: int) -> Windows:
    """Windows of ``length`` words of one text. ``firsts`` has each text's first word and
    the total, ``owners`` what is compared between equal windows of different texts."""
    sizes = np.diff(firsts)
    prints = Fingerprints(words)
    inside = np.arange(len(words))
    inside = inside[np.repeat(firsts[1:], sizes) - inside >= length]
    if not len(inside):
        none = np.zeros(0, np.uint64)
        return Windows(np.zeros(0, np.int64), np.zeros(0, np.int64), none, none, none, lambda p: none)
    edges = np.zeros(len(words), bool)
    edges[firsts[:-1][sizes > 0]] = True
    name, size, first, last = symbols(words, edges)
    # A symbol's neighbours may belong to the text before or after: no window then holds all that decide on it.
    reach = np.maximum.accumulate(first)
    at = np.searchsorted(reach, inside)
    best, anchor = np.zeros(len(inside), np.uint64), np.full(len(inside), -1)
    rank = np.minimum(size, 15).astype(np.uint64) << np.uint64(60) | name >> np.uint64(4)
    for step in range(length):
        symbol = np.minimum(at + step, len(name) - 1)
        better = (first[symbol] >= inside) & (last[symbol] < inside + length) & (rank[symbol] > best)
        best[better], anchor[better] = rank[symbol[better]], symbol[better]
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (anchor[1:] != anchor[:-1]) | (anchor[1:] < 0)
    starts = np.flatnonzero(new)
    low, high = inside[starts], inside[np.append(starts[1:], len(inside)) - 1] + 1
    content = prints.of(low, high + length - 1)
    # A window without such a symbol, as in a long run of one word, stands for itself.
    names = np.where(anchor[starts] < 0, content, mixed(best[starts]))
    text = np.repeat(np.arange(len(sizes)), sizes)
    return Windows(low, high, names, mixed(content ^ (high - low).astype(np.uint64)), owners[text[low]],
                   lambda place: prints.of(place, place + length))


def remove_repeated_passages(df: DataFrame, length: int = 13, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that a window of ``length`` words covers whose words also start
    in a document with a smaller id.

    Returns for each row its id, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. Windows are judged on the input. Ids are whole numbers; a null
    id counts as larger than all others. Rows with one id do not count as earlier than each
    other. A null text has no words. Columns beside id and text are ignored; an empty table
    gives an empty one.
    """
    docs = df.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))

    def words_of(shard: pa.Table):
        data, offsets = bytes_of(shard["text"])
        starts, ends, firsts = word_bounds(data, offsets)
        return data, starts, ends, firsts

    def windows(shard: pa.Table) -> Windows:
        data, starts, ends, firsts = words_of(shard)
        ids = shard["id"].combine_chunks()
        owners = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        owners[ids.is_null().to_numpy(zero_copy_only=False)] = np.uint64(2**64 - 1)
        return word_windows(byte_fingerprints(data).of(starts, ends), firsts, owners, length)

    def finish(shard: pa.Table, repeated: np.ndarray) -> pa.Table:
        data, starts, ends, firsts = words_of(shard)
        place = np.arange(len(starts))
        last = np.full(len(starts), -length)
        last[:len(repeated)] = np.where(repeated[:len(starts)], place[:len(repeated)], -length)
        removed = place - np.maximum.accumulate(last) < length
        gone = np.diff(np.append(0, np.cumsum(removed))[firsts])
        whole = data.tobytes()
        kept = []
        for first, after, count in zip(firsts[:-1], firsts[1:], gone):
            own = whole[starts[first]:ends[after - 1]].split() if after > first else []
            if count:
                own = [word for word, drop in zip(own, removed[first:after].tolist()) if not drop]
            kept.append(b" ".join(own))
        return pa.table({"id": shard["id"], "n_words": pa.array(np.diff(firsts)), "n_removed": pa.array(gone),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    found = mark_repeats(docs, "id", "text", windows, finish, "id long, n_words long, n_removed long, kept string", by_owner=True)
    return found.withColumnRenamed("id", id_column)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removing windows of 13 words that an earlier document holds: how
    many words went, and the SHA-256 of the rest."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

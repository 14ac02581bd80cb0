"""Finding windows of text that occur more than once in a whole corpus.

Documents are dealt into shards of bounded size. Every window (a fixed number of bytes
or words) belongs to an anchor that its own content determines, so equal windows have
equal anchors. Neighbouring windows with the same anchor form a run. Three passes over
the shards then settle all windows:

1. Each shard sends the distinct (anchor, content) pairs of its runs. Where two shards
   hold the same pair, all windows of the run are repeated at once. Where an anchor
   occurs once, none is.
2. Only runs whose anchor occurs with differing contents are still open. One shard per
   content sends the fingerprints of their single windows, each with its anchor: two
   windows only count as equal if both agree.
3. The answers come back to the shards, which mark what is repeated.

What is sent are sorted arrays of 64-bit keys, cut by key range; the tasks that merge
them see one range each. Copies are collapsed before anything is sent, so a text with
very many copies costs no more than one copy for each shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES, RANGE_BYTES = 2_000_000, 8_000_000
SENT = "shard long, range long, step int, data binary"


@dataclass
class Windows:
    """The windows of one shard. ``low`` and ``high`` bound the windows of each run,
    ``owner`` is compared between equal runs, ``prints`` gives fingerprints by window."""

    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    prints: Callable[[np.ndarray], np.ndarray]


def grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by the keys, first key first: the order, where each group of equals starts
    in it, and the group of every entry."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def dealt(shard: int, ranges: int, step: int, *arrays: np.ndarray) -> pa.Table:
    """Rows to send: the arrays, sorted by the first, cut into ranges of its values."""
    part = ((arrays[0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    data = [b"".join(x[a:b].tobytes() for x in arrays) for a, b in zip(cuts, [*cuts[1:], len(part)])]
    return pa.table({"shard": pa.array(np.full(len(cuts), shard), pa.int64()), "range": pa.array(part[cuts], pa.int64()),
                     "step": pa.array(np.full(len(cuts), step), pa.int32()), "data": pa.array(data, pa.binary())})


def gathered(sent: pa.Table, columns: int) -> list[np.ndarray]:
    """The arrays of all rows, one after another."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64).reshape(columns, -1) for x in sent["data"]]
    return list(np.concatenate(parts, axis=1)) if parts else [np.zeros(0, np.uint64)] * columns


def answered(sent: pa.Table, columns: int, codes: np.ndarray) -> pa.Table:
    """One byte for each entry, back to the shard that sent it."""
    sizes = [len(x.as_buffer()) // (8 * columns) for x in sent["data"]]
    data = [part.tobytes() for part in np.split(codes.astype(np.uint8), np.cumsum(sizes)[:-1])]
    return sent.set_column(3, "data", pa.array(data, pa.binary()))


def codes_of(answers: pa.Table, step: int) -> np.ndarray:
    own = answers.filter(pc.equal(answers["step"], step)).sort_by("range")
    return np.frombuffer(b"".join(own["data"].to_pylist()), np.uint8)


def later(owner: np.ndarray, order: np.ndarray, starts: np.ndarray, group: np.ndarray, by_owner: bool) -> np.ndarray:
    """Entries that an equal one precedes (by owner), or that have any equal one. An owner
    over zero that is not compared says that its shard itself holds the entry repeatedly."""
    if not len(owner):
        return np.zeros(0, bool)
    if by_owner:
        return owner > np.minimum.reduceat(owner[order], starts)[group]
    return (np.diff(starts, append=len(order))[group] > 1) | (owner > 0)


def merge_runs(sent: pa.Table, by_owner: bool) -> pa.Table:
    """Bit 1: the run's windows are repeated. Bit 2: the shard has to send them singly."""
    anchor, content, owner = gathered(sent, 3)
    order, starts, group = grouped(anchor, content)
    repeated = later(owner, order, starts, group, by_owner)
    first = np.zeros(len(order), bool)
    first[order[starts]] = True
    _, anchors, of_anchor = grouped(anchor)
    contents = np.bincount(of_anchor[first], minlength=len(anchors))[of_anchor]
    return answered(sent, 3, repeated + 2 * ((contents > 1) & (~repeated if by_owner else first)))


def merge_windows(sent: pa.Table, by_owner: bool) -> pa.Table:
    """Bit 1: the window is repeated."""
    prints, anchor, owner = gathered(sent, 3)
    return answered(sent, 3, later(owner, *grouped(prints, anchor), by_owner))


def distinct_runs(own: Windows, by_owner: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First entry of each distinct run, the group of every run, the owner to send."""
    order, starts, group = grouped(own.anchor, own.content)
    if not len(order):
        return order, group, own.owner
    sizes = np.diff(starts, append=len(order))
    return order[starts], group, np.minimum.reduceat(own.owner[order], starts) if by_owner else (sizes > 1).astype(np.uint64)


def open_windows(own: Windows, codes: np.ndarray, group: np.ndarray, chosen: np.ndarray, least: np.ndarray,
                 by_owner: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that are sent singly, their anchors and owners. A copy within the shard adds none."""
    runs = np.flatnonzero(own.owner == least[group]) if by_owner else np.sort(chosen)
    runs = runs[codes[group[runs]] & 2 > 0]
    sizes = own.high[runs] - own.low[runs]
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(own.low[runs], sizes) + steps, np.repeat(own.anchor[runs], sizes), np.repeat(own.owner[runs], sizes)


def distinct_windows(prints: np.ndarray, anchors: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct windows by fingerprint and anchor, the least owner of each, and the group of every window."""
    order, starts, group = grouped(prints, anchors)
    least = np.minimum.reduceat(owners[order], starts) if len(order) else owners
    return prints[order[starts]], anchors[order[starts]], least, group


def mark_repeats(df: DataFrame, id_column: str, text: str, windows: Callable[[pa.Table], Windows],
                 finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, by_owner: bool,
                 repeats_within: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Find the repeated windows of all texts and let ``finish`` turn each shard and the
    mask of its repeated windows into rows of ``schema``.

    A window counts as repeated if it occurs anywhere else or, with ``by_owner``, if it
    occurs with a smaller owner. ``repeats_within(shard, positions, prints)`` says which
    windows a shard itself holds repeatedly.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards, ranges = 1 + size // SHARD_BYTES, 1 + size // RANGE_BYTES
    docs = df.withColumn("shard", F.pmod(F.xxhash64(id_column, text), F.lit(shards)))  # ids may be null or repeat

    def send_runs(shard: pa.Table) -> pa.Table:
        own = windows(shard)
        chosen, _, owner = distinct_runs(own, by_owner)
        return dealt(shard["shard"][0].as_py(), ranges, 1, own.anchor[chosen], own.content[chosen], owner)

    def settle(shard: pa.Table, answers: pa.Table) -> tuple:
        own = windows(shard)
        chosen, group, least = distinct_runs(own, by_owner)
        codes = codes_of(answers, 1)
        positions, anchors, owners = open_windows(own, codes, group, chosen, least, by_owner)
        return own, codes, group, least, positions, own.prints(positions), anchors, owners

    def send_windows(shard: pa.Table, answers: pa.Table) -> pa.Table:
        *_, positions, prints, anchors, owners = settle(shard, answers)
        keys, names, least, group = distinct_windows(prints, anchors, owners)
        if repeats_within:
            least = np.zeros(len(keys), np.uint64)
            least[group[repeats_within(shard, positions, prints)]] = 1
        return dealt(shard["shard"][0].as_py() if len(shard) else 0, ranges, 2, keys, names, least)

    def mark(shard: pa.Table, answers: pa.Table) -> pa.Table:
        own, codes, group, least, positions, prints, anchors, owners = settle(shard, answers)
        whole = codes[group] & 1 > 0
        if by_owner:
            whole |= own.owner > least[group]
        change = np.zeros(int(own.high.max(initial=0)) + 1, np.int64)
        np.add.at(change, own.low[whole], 1)
        np.add.at(change, own.high[whole], -1)
        repeated = np.cumsum(change) > 0
        if len(positions):
            *_, least, group = distinct_windows(prints, anchors, owners)
            single = codes_of(answers, 2)[group] & 1 > 0
            if by_owner:
                single |= owners > least[group]
            repeated[positions[single]] = True
        return finish(shard, repeated)

    def join_runs(sent: pa.Table) -> pa.Table:
        return merge_runs(sent.sort_by("shard"), by_owner)  # the same answers whenever a task runs again

    def join_windows(sent: pa.Table) -> pa.Table:
        return merge_windows(sent.sort_by("shard"), by_owner)

    by_shard = docs.groupBy("shard")
    # Dealt by shard explicitly, so that both uses below read one shuffle.
    answers = by_shard.applyInArrow(send_runs, SENT).groupBy("range").applyInArrow(join_runs, SENT).repartition("shard")
    more = (by_shard.cogroup(answers.groupBy("shard")).applyInArrow(send_windows, SENT)
            .groupBy("range").applyInArrow(join_windows, SENT))
    return by_shard.cogroup(answers.unionAll(more).groupBy("shard")).applyInArrow(mark, schema)

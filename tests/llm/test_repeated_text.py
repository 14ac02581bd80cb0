"""Repeated bytes and passages against a plain search over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchload.llm.passage_dedup import remove_repeated_passages
from pitchload.llm.substring_dedup import common_prefixes, remove_repeated_bytes, suffix_array


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts that share passages, hold runs of one word and copies of each other."""
    rng = random.Random(seed)
    words = ["the", "of", "é", "ab", "zorn", "𝛼𝛽", *(f"w{i}" for i in range(300))]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [make(rng.randrange(13, 60)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n ", "the " * 90, "the " * 40, "a", "xy" * 400, "yx" * 150]
    for _ in range(60):
        parts = [make(rng.randrange(0, 40))]
        for _ in range(rng.randrange(0, 3)):
            parts += [rng.choice(shared)[rng.randrange(0, 5):], make(rng.randrange(0, 20))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(word for part in parts for word in part))
    near = texts[-1].split()
    for _ in range(12):
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    return texts + texts[10:20]


def without_repeated_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    found = []
    for text in data:
        drop = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                drop[i:i + length] = True
        kept = bytes(b for b, d in zip(text, drop) if not d)
        found.append((len(text), int(drop.sum()), int((np.diff(drop.astype(int), prepend=0) == 1).sum()), kept))
    return found


def without_repeated_passages(rows, length):
    split = [(i, (t or "").split()) for i, t in rows]
    seen: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - length + 1):
            key = tuple(words[k:k + length])
            seen[key] = min(i, seen.get(key, i))
    found = []
    for i, words in split:
        drop = [False] * len(words)
        for k in range(len(words) - length + 1):
            if seen[tuple(words[k:k + length])] < i:
                drop[k:k + length] = [True] * length
        found.append((i, len(words), sum(drop), " ".join(w for w, d in zip(words, drop) if not d)))
    return found


@pytest.mark.parametrize("text", [b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"a", b"ab\0\0ab\0", b"abcabcabcabcabcabcabcabcabc" * 9])
def test_suffixes_are_sorted_and_their_common_prefixes_measured(text):
    data = np.frombuffer(text, np.uint8)
    order, _ = suffix_array(data)
    suffixes = [text[i:] for i in order]
    assert suffixes == sorted(suffixes)
    shared = common_prefixes(data, order)
    for before, after in zip(order, order[1:]):
        size = shared[after]
        assert text[before:before + size] == text[after:after + size]
        assert text[before + size:before + size + 1] != text[after + size:after + size + 1] or max(before, after) + size == len(text)


@pytest.mark.parametrize("shard_bytes", [400, 2_000_000])
def test_repeated_bytes_match_a_plain_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr("pitchload.llm.repeats.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("pitchload.llm.repeats.RANGE_BYTES", 5_000)
    texts = made_up_texts(1)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int, kept string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(df, 60).collect()}
    assert [rows[i] for i in range(len(texts))] == without_repeated_bytes(texts, 60)


@pytest.mark.parametrize("shard_bytes", [400, 2_000_000])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr("pitchload.llm.repeats.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("pitchload.llm.repeats.RANGE_BYTES", 5_000)
    rows = [(i - 20, t) for i, t in enumerate(made_up_texts(2))]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(df).collect()]
    assert sorted(found) == sorted(without_repeated_passages(rows, 13))


def test_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    df = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect()) == [(0, 40), (0, 40), (5, 0), (5, 0)]
    assert {r.n_removed for r in remove_repeated_bytes(df).collect()} == {len(text)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == remove_repeated_bytes(df).count() == 0



"""Groups by shared shingles against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchload.llm import minhash


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_groups(rows: list[tuple]) -> dict:
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}
    near = {i: [j for j in sets if i == j or (sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))] for i in sets}
    for _ in sets:
        root = {i: min(root[j] for j in near[i]) for i in sets}
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("unit", [500_000, 3_000])
def test_groups_match_all_pairs(spark, monkeypatch, unit):
    monkeypatch.setattr(minhash, "UNIT_SHINGLES", unit)
    rng = random.Random(unit)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "ÀB c d e", "àb c d e", "same " * 50, "same " * 9]
    for _ in range(4):  # copies of one text that are often too far from each other to be linked
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        copies = [edited(rng, base, rng.randrange(1, 7)) for _ in range(25)]
        texts += [" ".join(w) for w in [*copies, base, base]]
    chain = [f"c{i}" for i in range(120)]
    for _ in range(12):
        chain = edited(rng, chain, 2)
        texts.append(" ".join(chain).title())
    rows = [(5000 - 7 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_shingles": F.lit("mine"), "key": F.lit(1)})
    found = minhash.group_similar_sets(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_groups(rows)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text + " more"), (4, text + " more"), (9, None), (None, "alone here")], "doc_id long, text string")
    found = minhash.group_similar_sets(docs).collect()
    assert sorted(map(str, ((r.n_shingles, r.component_id) for r in found))) == sorted(map(str, [(78, 4), (78, 4), (79, 4), (79, 4), (0, 9), (1, None)]))
    assert minhash.group_similar_sets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [2**28, 2**15])
def test_probable_rows_hold_all_wanted_ones(spark, monkeypatch, bits):
    monkeypatch.setattr(minhash, "FIELD_BITS", bits)
    rows = spark.range(40_000).withColumn("key", F.xxhash64("id"))
    found = {r.id for r in minhash.probable(rows, rows.filter("id % 10 = 3"), "key").collect()}
    assert found >= set(range(3, 40_000, 10)) and len(found) < (6_500 if bits > 2**15 else 10_000)
    assert minhash.probable(rows, rows.limit(0), "key").isEmpty()


def test_documents_and_the_one_that_stays(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(80))
    spark.createDataFrame([(8, text), (3, text + " more"), (5, ""), (None, "x")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = minhash.document_similarity_groups(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    assert {tuple(r) for r in found.collect()} == {(8, 78, 3, False), (3, 79, 3, True), (5, 0, 5, True), (None, 1, None, False)}


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    agree = []
    for shared, apart in ((17, 2), (170, 20), (1700, 200)):
        for _ in range(60):
            values = rng.integers(0, 2**64, shared + apart, dtype=np.uint64)
            sets = [np.sort(values[:shared + apart // 2]), np.sort(np.concatenate([values[:shared], values[shared + apart // 2:]]))]
            signs = minhash.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            agree.append((signs[0] == signs[1]).mean() - shared / (shared + apart))
    assert abs(np.mean(agree)) < 0.02

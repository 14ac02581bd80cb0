"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchload.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_manifest(rows: list[dict]) -> list[tuple]:
    parts = defaultdict(list)
    for row in rows:
        parts[row["source"]].append((row["doc_id"] is not None, row["doc_id"], plain_leaf(row), row))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf, _ in sorted(parts[s], key=lambda x: x[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    found = []
    for part, name in enumerate(names):
        for at, (_, doc, leaf, row) in enumerate(sorted(parts[name], key=lambda x: x[:3])):
            changed = doc is not None and row["text"] is not None and zlib.crc32(str(doc).encode()) % 5 == 0
            folded = plain_leaf(row | {"text": re.sub("[A-Z]", lambda m: m[0].lower(), row["text"])}) if changed else leaf
            siblings = []
            for levels, place in ((trees[name], at), (top, part)):
                for level in levels[:-1]:
                    run, own = level[place - place % 16:place - place % 16 + 16], place % 16
                    siblings += run[:own] + run[own + 1:]
                    folded, place = digest(*run[:own], folded, *run[own + 1:]), place // 16
            found.append((doc, leaf, trees[name][-1][0], top[-1][0], digest(*siblings), folded, folded == top[-1][0]))
    return sorted(found, key=str)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 4096, 4097, 70_000])
def test_log_positions_follow_completion(leaves):
    log = []
    levels = [leaves]
    while levels[-1] > 1:
        levels.append(-(-levels[-1] // 16))
    for leaf in range(leaves):
        log.append((0, leaf))
        for level in range(1, len(levels)):
            below = log[-1][1]
            if below % 16 < 15 and below < levels[level - 1] - 1:
                break
            log.append((level, below // 16))
    level, node = np.array(log).T
    assert manifest.log_position(level, node, leaves).tolist() == list(range(len(log)))


def test_documents_match_a_plain_manifest(spark, tmp_path):
    rows = [(i, "big", "en", i, f"Text {i}") for i in range(4500)]  # more than one builder takes
    rows += [(-i, f"site {i % 40}", None, None, None if i % 7 else "É" * i) for i in range(1, 90)]
    rows += [(5, None, "en", 1, "NO SOURCE"), (6, "", "en", 1, ""), (7, "ü", "en", 1, "x" * 100_000)]
    spark.createDataFrame(rows, DOCS).withColumn("tree", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest([dict(zip(COLUMNS, r)) for r in rows])


def test_rows_without_id_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "y"), (3, "a", "en", 1, "Same"), (3, "a", "en", 1, "Same"), (3, "a", "en", 1, "Other")]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert sorted(map(tuple, manifest.document_manifest(spark, f"{tmp_path}/some").collect()), key=str) == plain_manifest([dict(zip(COLUMNS, r)) for r in rows])
    assert manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0

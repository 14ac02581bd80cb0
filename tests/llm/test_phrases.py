"""Phrases against n-grams counted one by one in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchload.llm import phrases

DOCS = "doc_id long, lang string, text string"


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(" ".join(own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = []
    for lang, f in counts.items():
        frequent = [p for p in f if " " in p and f[p] >= least]
        scored = []
        for p in frequent:
            if any(f" {p} " in f" {q} " and 100 * f[q] >= 80 * f[p] for q in frequent if q != p):
                continue
            own = p.split(" ")
            cuts = [(f[" ".join(own[:k])], f[" ".join(own[k:])]) for k in range(1, len(own))]
            score, _, l, r = min((2_000_000 * f[p] // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -f[p], p.encode(), (p, f[p], l, r, words[lang], score)))
        found += [(lang, rank, *row) for rank, (*_, row) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [8_000_000, 3_000])
def test_phrases_match_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "RANGE_BYTES", shard)
    rng = random.Random(shard)
    passages = [" ".join(rng.choice(["the", "of", "big", "Red", "é"]) + str(rng.randrange(4)) for _ in range(12)) for _ in range(12)]
    rows = []
    for i in range(500):
        parts = [rng.choice([*passages, "new york city", "a a a a a a", "x.y", "  odd\tspace", "New  York", f"w{rng.randrange(99)}"]) for _ in range(rng.randrange(12))]
        rows.append((i, rng.choice(["en", "de", None, "ü"]), rng.choice([" ", ", ", "\n", "\r\n", " ? "]).join(parts)))
    rows += [(501, "en", None), (502, "en", ""), (503, "en", " .\n"), (503, "en", "New York " * 9000), (None, "none", "once only")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit("mine"), "shard": F.lit(1)})
    found = phrases.collocations(docs, least=20, top=150)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 20, 150)


def test_empty_tables_and_types(spark, tmp_path):
    docs = spark.createDataFrame([(i, None, "Good morning, good morning") for i in range(20)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = phrases.document_phrases(spark, str(tmp_path))
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *((c, "bigint") for c in ("a", "l", "r", "n", "score"))]
    assert [tuple(r) for r in found.collect()] == [("und", 1, "good morning", 40, 40, 40, 80, 1_000_000)]
    assert phrases.collocations(docs.limit(0)).count() == 0

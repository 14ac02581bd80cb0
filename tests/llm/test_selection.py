"""Quality rules, near duplicates, test items, resampling and source mixing on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchload.llm import decontamination, near_duplicates, quality_classifier, quality_rules, source_mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, size: int) -> str:
    """Invented words, some of them frequent."""
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"word{rng.randrange(3000)}" for _ in range(size))


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_count_as_defined(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b", "a b c", "a a a a a", "é𝛼 # b\n\n # b\n # b", "x\x0b\x0cy\rz", *(prose(rng, n) + "\n" + prose(rng, 5) for n in (40, 60, 3000)), "same words here " * 60]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    rows = {r.doc_id: r.quality for r in quality_rules.apply_rules(df).collect()}
    for i, text in enumerate(texts):
        found, expect = rows[i], counts(text)
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == expect
        assert found.base_failed == (expect[0] < 50 or 100 * expect[4] > 50 * expect[0])
    assert [i for i in rows if rows[i].kept] == [9, 10]
    assert not quality_rules.apply_rules(df.filter("doc_id = 9").withColumn("text", F.upper("text"))).first().quality.kept
    assert quality_rules.apply_rules(df.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part_rows", [near_duplicates.PART_ROWS, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", part_rows)
    rng = random.Random(2)
    texts = [None, "", "One", "one", "ÀB c", "àb c"]
    for _ in range(25):
        words = prose(rng, rng.randrange(3, 300)).split()
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Changed"
    rows = [(1000 - 3 * i, t, "x") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in found} == {i: (prints[i], root[i]) for i in prints}
    kept = near_duplicates.one_of_each_group(spark.createDataFrame([(i, t, "en", None, 1) for i, t, _ in rows], DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert near_duplicates.group_near_duplicates(kept.limit(0)).count() == 0
    alone = spark.createDataFrame([(None, "a", "en", "s", 1), (None, "a", "en", "s", 1)], DOCS)
    assert [r.component_id for r in near_duplicates.group_near_duplicates(alone).collect()] == [None, None]


def test_test_items_are_found_in_any_order(spark):
    rng = random.Random(3)
    item = [f"q{i}" for i in range(40)]
    whole, half = " ".join(item).title(), " ".join(item[:18])
    swapped = " ".join(item[20:30] + ["between"] + item[:20] + ["more"] + item[30:])
    texts = [None, "", prose(rng, 400), f"{prose(rng, 90)}, {whole}! {prose(rng, 9)}", f"{prose(rng, 30)} {swapped}", f"{half} {prose(rng, 40)} {half}", whole]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "the of"), (10, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in decontamination.leaked_items(docs, items).collect()) == [(3, 7, 1.0), (4, 7, 1.0), (6, 7, 1.0)]
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, items).collect()) == [0, 1, 2, 5]
    assert decontamination.leaked_items(docs, items.limit(0)).count() == decontamination.leaked_items(docs.limit(0), items).count() == 0


def plain_tokens(text: str) -> list[str]:
    """Runs of letters and digits or of signs; a token standing for the third time in a row is just that."""
    found = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\x20\x09-\x0D]+", text)
    return ["(thrice)" if i > 1 and found[i - 2:i + 1] == [token] * 3 else token for i, token in enumerate(found)]


def test_importance_matches_plain_counts(spark):
    rng = random.Random(10)
    rows = [("", None), ("only new words", None)]
    for i in range(600):
        words = prose(rng, 60) + rng.choice([" fine work!", "", ""] if i % 3 < 2 else [" spam spam spam spam <<", " fine", ""])
        rows.append((words, (1, 1, 0)[i % 3] if i < 450 else None))
    ratios = quality_classifier.fitted(spark.createDataFrame(rows, "text string, label int"))
    target, raw, held = Counter(), Counter(), {0: Counter(), 1: Counter()}
    for text, label in rows:
        tokens = plain_tokens(text)
        raw.update(tokens)
        target.update(tokens * (label == 1))
        if label is not None:
            held[label].update(set(tokens))
    share = target.total() / raw.total()
    expect = {}
    for token in raw:
        chance = held[1][token] * 150 / 300
        if abs(held[0][token] - chance) > 4 * np.sqrt(chance + 1):
            expect[token] = np.log((target[token] + 1) / (raw[token] * share + 1))
    assert expect["spam"] < 0 and expect["work"] > 0 and "the" not in expect
    found = quality_classifier.importance(pa.array([t for t, _ in rows], pa.large_string()), ratios)
    assert found == pytest.approx([sum(expect.get(token, 0) for token in plain_tokens(t)) for t, _ in rows])


def test_resampling_drops_held_out_poor_texts(spark):
    rng = random.Random(4)
    docs, labels = [(-1, None, "en", None, 1)], [(None, 1, 0), (-1, None, None)]
    for i in range(900):
        poor = i % 3 == 0
        words = prose(rng, 80).split()
        for _ in range(8 * poor):
            words[rng.randrange(80)] = rng.choice(["awful", "rotten", "nasty"])
        docs.append((i, " ".join(words), "en", None, 1))
        labels += [(i, 1, int(poor))] * (i < 600)
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_classifier.good_documents(docs, labels).collect()}
    new = range(600, 900)
    assert sum(i in kept for i in new if i % 3) >= 195 and sum(i in kept for i in new if i % 3 == 0) <= 5
    assert quality_classifier.good_documents(docs, labels.limit(0)).count() == 901
    assert quality_classifier.good_documents(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("k", [1, 2, 500, 3999, 4000])
def test_kth_largest(spark, k):
    df = spark.range(4000).select((F.pow(F.col("id") % 1999, F.lit(3)) / 7).alias("x"))
    values = sorted((r.x for r in df.collect()), reverse=True)
    assert quality_classifier.kth_largest(df, "x", k) == values[k - 1]


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 150)
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", None, "ü"]), rng.randrange(0, 300)) for i in range(4000)] + [(None, "a", 5), (None, "a", 5), (1, "tiny", 10), (1, "empty", None)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    found = source_mix.mix_sources(df).collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, source_mix.mix_sources(df.repartition(7)).collect()))
    size, target, taken = Counter(), {}, Counter()
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    expect, weights = {}, dict(zip(sorted(size, key=lambda s: (s is None, s)), [1, 2, 3] * 3))
    while len(expect) < len(size):  # share out, fix those above their limit, and start again with the rest
        left = {s: (sum(size.values()) - sum(expect.values())) * weights[s] / sum(weights[x] for x in size if x not in expect) for s in size if s not in expect}
        full = [s for s in left if left[s] > 3 * size[s]]
        expect |= {s: 3 * size[s] for s in full} if full else left
    assert target == pytest.approx(expect)
    assert all(abs(taken[s] - target[s]) <= 300 for s in size)
    assert source_mix.mix_sources(df.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_its_targets_beside_a_very_long_document(spark, monkeypatch, seed):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 700)
    rng = random.Random(6)
    rows = [(i, s, rng.randrange(100, 700)) for i, s in enumerate(["a"] * 500 + ["b"] * 2000 + ["c"] * 400)] + [(-1, "a", 20_000), (-2, "b", 50_000), (-3, "c", 20_000)]
    taken, target = Counter(), {}
    for r in source_mix.mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), seed=seed).collect():
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.003 * target[s] for s in target)


def test_long_documents_keep_their_probability():
    sizes = np.array([8_000.0, 4_000.0, *range(100, 700, 5)])
    taken = [source_mix.settle_long(np.full(len(sizes), 0.3), sizes, np.random.default_rng(seed)) for seed in range(400)]
    assert all(t @ sizes == pytest.approx(0.3 * sizes.sum()) and set(t[:2]) <= {0, 1} for t in taken)
    assert np.mean(taken, axis=0)[:2] == pytest.approx([0.3, 0.3], abs=0.08)


def test_rows_without_an_id_are_judged_by_themselves(spark):
    rng = random.Random(7)
    item = " ".join(f"q{i}" for i in range(40))
    texts = [prose(rng, 60), item, prose(rng, 60), None]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i in (None, 5) for t in texts], DOCS)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert Counter((r.doc_id, r.text) for r in decontamination.clean_documents(docs, items).collect()) == Counter((i, t) for i in (None, 5) for t in texts if t != item)


def test_poor_texts_without_an_id_are_dropped(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(700):
        poor = i % 2 == 0
        text = prose(rng, 80) + " awful rotten nasty" * (8 * poor)
        docs.append((i if i < 600 else None, text, "bad" if poor else "good", None, 1))
        labels += [(i, 1, int(poor))] * (i < 600)
    kept = quality_classifier.good_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = Counter(r.lang for r in kept.filter("doc_id is null").collect())
    assert found["good"] >= 45 and found["bad"] <= 3


def test_mix_takes_rows_without_an_id_one_by_one(spark):
    rows = [(None, f"w{i} " * 10, "en", "ab"[i % 2], 1) for i in range(400)] + [(1, "same words", "en", "a", 1)] * 3
    docs = spark.createDataFrame(rows, DOCS)
    targets = {r.source: r.target for r in source_mix.source_targets(source_mix.sized(docs)).collect()}
    taken = Counter()
    for r in source_mix.mixed_documents(docs).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 200) for _ in range(3))
    rows = [(3, a), (3, a), (None, a), (4, a), (None, b), (None, b), (None, b.title()), (None, c), (9, c), (9, c.upper())]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], DOCS)
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == sorted([(a, 3), (b, None), (c, 9)])

"""Columns of the user come through unchanged, whatever their names, and paths lead to one place."""

from __future__ import annotations

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from pitchload.llm import near_duplicates, quality_classifier, quality_rules, source_mix, storage

CLASHING = ("row", "row_key", "row_check", "copy", "copies", "drawn_id", "text_hash", "component_id", "quality_words", "quality_lines", "quality_windows", "quality_n_words")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(f"w{i * 100 + k}" for k in range(60)) for i in range(6)]
    rows = spark.createDataFrame([(i, t, "en", "ab"[i % 2], 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    return rows.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in CLASHING})


@pytest.mark.parametrize("stage", ["rules", "groups", "classifier", "mix"])
def test_clashing_names(spark, docs, stage):
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    found = {"rules": lambda: quality_rules.apply_rules(docs).drop("quality"), "groups": lambda: near_duplicates.one_of_each_group(docs),
             "classifier": lambda: quality_classifier.good_documents(docs, labels), "mix": lambda: source_mix.mixed_documents(docs)}[stage]()
    assert found.columns == docs.columns
    rows = {tuple(r) for r in found.collect()}
    assert rows and rows <= {tuple(r) for r in docs.collect()} and (stage == "mix" or len(rows) == 6)


def test_folders_have_a_scheme_that_files_can_follow(spark, tmp_path):
    folder = storage.fresh_folder(spark, "paths")
    system, place = storage.file_system(folder)
    assert folder.startswith("file:/") and isinstance(system, fs.LocalFileSystem) and place.startswith("/")
    assert storage.file_system(f"{tmp_path}/a:b")[1] == f"{tmp_path}/a:b"


def test_cluster_names_of_a_store(monkeypatch):
    asked = []
    monkeypatch.setattr(storage.fs, "FileSystem", type("Store", (), {"from_uri": staticmethod(lambda uri: asked.append(uri) or (None, uri))}))
    for path in ("s3a://bucket/x", "hdfs://host/x"):
        storage.file_system(path)
    assert asked == ["s3://bucket/x", "hdfs://host/x"]

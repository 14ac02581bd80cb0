"""Round trips of token files and web archives, and token counts against the library."""

from __future__ import annotations

import hashlib
import io
import os
import zlib
from base64 import b32encode

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchload.llm import token_counts, token_files, warc

# Invented texts with odd spacing, special strings and scripts.
TEXTS = [None, "", " ", "a", "don't  stop\n\n we'll 'rest  ", "a<|endoftext|>b <|endoftext|> ", "x y　 z \x1c a", "日本語 テキスト🙂🙂 é",
         "!!!!!!!! " + "a" * 900, "\t\t x\r\n", "1234567 12a ' 's", "The End. THE END", "word " * 3000, "İ ΑΣ Σ é", "line.\nNext line\n", "\nx", "a \nb"]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library_at_every_prefix(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, size = library("byte_bpe_50k.json"), lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts.count_tokens(df, path, 5).collect()}
    own = token_counts.counter(open(path, encoding="utf-8").read())
    for i, text in enumerate(t or "" for t in TEXTS):
        assert rows[i].n_tokens == size(text) and rows[i].over_limit == (size(text) > 5)
        assert size(text[:rows[i].fitting_chars]) <= 5 and (rows[i].n_tokens > 5 or rows[i].fitting_chars == len(text))
        assert [own.count(text[:k]) for k in range(min(60, len(text)))] == [size(text[:k]) for k in range(min(60, len(text)))]
    for word in (" understanding", "zzzqx", "naïve", " 123456789", "<|endof", "=========="):
        assert own.counts(word.encode())[-1] == size(word)
    assert token_counts.count_tokens(df.limit(0), path, 5).count() == 0


def test_token_files_hold_what_the_library_gives(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = library("word_bpe_49k.json")
    rows = [(3 * i - 20, t) for i, t in enumerate(TEXTS)] + [(None, "last"), (5, "same"), (5, "same")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = token_files.read_token_files(token_files.write_token_files(df, path, 1, str(tmp_path))).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert token_files.token_files(spark, df.limit(0)).count() == 0
    one = token_files.token_files(spark, df.filter("doc_id = 5").limit(1)).first()
    assert one.ids_crc32 == zlib.crc32(found[[r.doc_id for r in found].index(5)].ids)


def test_only_unusual_words_go_through_the_whole_tokenizer():
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.words = tokenizer, tokenizer.model, []

        def encode_batch_fast(self, words, **options):
            self.words += words
            return self.tokenizer.encode_batch_fast(words, **options)

    own = token_files.WordEncoder(library("word_bpe_49k.json").to_str())
    own.tokenizer = watched = Watched(own.tokenizer)
    texts = ["¿Qué? l'Été «ÿß»", "", " ΑΣ Été,Æon ", "ΑΣ 日本 e\u0301 été"]
    found = own.encode(pa.array(["left out", *texts]).slice(1))
    assert [np.frombuffer(ids, own.dtype).tolist() for ids in found] == [watched.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(watched.words) == sorted(["ΑΣ", "日本", "e\u0301"])


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(5, "http://a/\r\nx: y", "same"), (2, None, "same"), (9, "u", None), (8, "u", ""), (7, "ü", "é" * 70_000), (None, "u", "same"), (2, "u", "same"), (None, "u", "alone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(df, str(tmp_path))).collect()
    digest = lambda t: b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    expect = {(5, "revisit", 2), (2, "response", None), (9, "revisit", 8), (8, "response", None), (7, "response", None), (None, "revisit", 2), (None, "response", None)}
    assert len(found) == len(pages) and {(r.page_id, r.record_type, r.refers_to) for r in found} == expect
    assert sorted((r.payload_digest, r.payload_bytes) for r in found) == sorted((digest(t), len((t or "").encode())) for *_, t in pages)
    assert bytes(next(r.payload for r in found if r.page_id == 7)).decode() == "é" * 70_000
    assert {r.record_type for r in warc.read_archives(warc.write_archives(df, str(tmp_path), revisit_bytes=5)).collect()} == {"response"}
    assert warc.read_archives(warc.write_archives(df.limit(0), str(tmp_path))).count() == 0


def test_damaged_archives_are_refused():
    good = warc.record("urn:page:1", "u", "2024-01-01T00:00:00Z", b"payload", None)
    read = lambda data: [warc.parsed(m) for m in warc.members(io.BytesIO(data).read)]
    assert read(good + good)[1][2] == b"payload"
    plain = zlib.decompress(good, 31).replace(b"payload\r\n", b"paYload\r\n")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    for bad in (good[:-9], packer.compress(plain) + packer.flush()):
        with pytest.raises(warc.DamagedRecord):
            read(bad)

"""Token ids of a corpus as flat binary files that training jobs map into memory.

A part holds the ids of a contiguous range of documents: ``<part>.bin`` has unsigned
little-endian integers, ``<part>.idx`` the 64-bit offset of every document in them and the
end, ``<part>.doc`` the 64-bit document ids. A table lists the parts in order with the
number of ids before each, the running sum over their sizes.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchload.llm.storage import file_system, fresh_folder, one_task_each, stored, table
from pitchload.llm.text import blocks, bytes_of
from pitchload.llm.token_counts import byte_letters

NULL_ID = -2**63
#: So many words keep their ids in a Python worker, then only those of the last texts do.
REMEMBERED, REMEMBERED_BYTES = 700_000, 64
#: Texts of about so many bytes are encoded together.
BLOCK_BYTES = 16_000_000
#: Characters beyond ASCII that no normalization changes except to lower case, whatever stands beside them in a word of such characters.
LATIN = "¡«»¿ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PART = pa.schema({"part": pa.int32(), "path": pa.string(), "width": pa.int32(), "documents": pa.int64(), "tokens": pa.int64()})


def piece_pattern(definition: dict) -> regex.Pattern | None:
    """How a tokenizer cuts lower-case Latin words into the pieces that its model takes, byte by
    byte. None if its definition has other steps than those known to leave such words alone."""
    normalizers = (definition.get("normalizer") or {}).get("normalizers", [])
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    plain = [x["type"] for x in normalizers if x.get("pattern") != {"Regex": r"\s+"}] == ["NFC", "Lowercase"]
    if plain and [x["type"] for x in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"]):
        return regex.compile(steps[0]["pattern"]["Regex"])
    return None


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, so that each word has the
    same ids wherever it stands. Words repeat a lot and are encoded once, and so are the
    pieces of Latin words; all other words go through the whole tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        parsed = json.loads(definition)
        self.pieces, self.pattern = {}, piece_pattern(parsed)
        special = {token["content"][0] for token in parsed["added_tokens"]}  # such a word may hold a special string
        self.simple = re.compile("[" + "".join(re.escape(c) for c in [*map(chr, range(33, 127)), *LATIN] if c not in special) + "]*")
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.letters = str.maketrans({c: "".join(letters[b] for b in c.encode()) for c in LATIN})

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = np.array([token.id for token in self.tokenizer.model.tokenize(piece.translate(self.letters))], self.dtype).tobytes()
        return ids

    def new_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words that are not remembered."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        simple = [self.pattern is not None and len(w) <= REMEMBERED_BYTES and self.simple.fullmatch(w) is not None for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, x in zip(words, simple) if not x], add_special_tokens=False))
        return [b"".join(map(self.piece_ids, self.pattern.findall(w.lower()))) if x else np.array(next(others).ids, self.dtype).tobytes()
                for w, x in zip(words, simple)]

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of different words."""
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.new_ids([words[i].decode() for i in new])):
            found[i] = ids
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, range(len(words))
        self.known.update((words[i], found[i]) for i in new if len(words[i]) <= REMEMBERED_BYTES)
        return found

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Ids of each text. Every different word of the texts is looked up once."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        different = pa.array(self.word_ids(words.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary())
        data, ends = bytes_of(different.take(words.indices))
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [data.data[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return WordEncoder(definition)


def write_token_files(df: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending order of document id, each followed by
    ``end_id``, and return the table of parts: ``part``, ``path`` (without the ending),
    ``width`` (bytes of an id), ``documents``, ``tokens`` and ``first_token``.

    ``tokenizer`` is the path of a definition in JSON whose pre-tokenizer drops white space.
    The driver reads it. Null ids come last, a null text counts as empty, repeated rows are
    written as often as they occur, and an empty table gives no parts. A task that runs
    twice writes files of its own; only those of the run that counted are listed.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, documents, sizes = encoder(definition.value), [], []
        end = np.array([end_id], own.dtype).tobytes()
        system, place = file_system(folder)
        system.create_dir(place)
        name = f"part-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex[:8]}"
        with system.open_output_stream(f"{place}/{name}.bin") as out:
            for batch in batches:
                documents.append(batch["id"].to_numpy())
                for first, last in blocks(bytes_of(batch["text"])[1], BLOCK_BYTES):
                    found = own.encode(batch["text"].slice(first, last - first))
                    sizes.extend(len(ids) // own.dtype.itemsize + 1 for ids in found)
                    out.write(end.join([*found, b""]))
        offsets = np.cumsum([0, *sizes])
        for ending, values in (("idx", offsets), ("doc", np.concatenate([*documents, np.zeros(0, np.int64)]))):
            with system.open_output_stream(f"{place}/{name}.{ending}") as out:
                out.write(values.astype("<i8").tobytes())
        if sizes:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": f"{folder}/{name}", "width": own.dtype.itemsize,
                                               "documents": len(sizes), "tokens": int(offsets[-1])}], PART)

    rows = (df.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
            .withColumn("last", F.col("id") == NULL_ID))
    ordered = rows.repartitionByRange("last", "id").sortWithinPartitions("last", "id", "text")
    parts = stored(ordered.mapInArrow(write, "part int, path string, width int, documents long, tokens long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file, not for each document
    return parts.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read every document back: its id, ``start`` (ids of all documents before it) and
    ``ids`` as unsigned little-endian 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for batch in batches for row in batch.itertuples()):
            system, place = file_system(part.path, mapped=True)
            documents, offsets = (np.frombuffer(system.open_input_file(f"{place}.{x}").read_buffer(), "<i8") for x in ("doc", "idx"))
            with system.open_input_file(f"{place}.bin") as tokens:
                for first in range(0, len(documents), 500):
                    cuts = offsets[first:first + 501]
                    ids = np.frombuffer(tokens.read_buffer(int(cuts[-1] - cuts[0]) * part.width), f"<u{part.width}").astype("<u4")
                    own = documents[first:first + 500]
                    yield pd.DataFrame({
                        "id": pd.Series(own, dtype="Int64").mask(own == NULL_ID), "start": part.first_token + cuts[:-1],
                        "ids": [ids[a:b].tobytes() for a, b in zip(cuts - cuts[0], cuts[1:] - cuts[0])]})

    return one_task_each(parts).mapInPandas(read, "id long, start long, ids binary").withColumnRenamed("id", id_column)


def token_files(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents with the 49k word vocabulary, ending each with id 1, and report
    from the files where each stands, its length and the CRC-32 of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = read_token_files(write_token_files(docs, path, end_id=1, folder=fresh_folder(spark, "tokens")))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, as read back from storage."""
    return token_files(spark, table(spark, folder, "documents"))

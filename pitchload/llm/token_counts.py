"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

The encoding of a prefix ends in exactly one token, and what stands before that token
is the encoding of a shorter prefix. So the count at a prefix is the count at the
shorter one plus one: a dynamic programme over the bytes of each pre-token, which needs
no merge loop over the text and answers "how many tokens has the text up to here" and "how much text
fits a budget" from the stored counts. Pre-tokens repeat a lot, so their counts are
remembered within a Python worker.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.storage import table

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with at most one space before it, or white space that belongs to no word.
UNIT = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# How a word is cut into pre-tokens.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
WHITE = re.compile(f"[{SPACE}]")
# Longer strings are counted anew each time; so many others are remembered.
REMEMBERED_CHARS, REMEMBERED = 64, 1_000_000


def remember(known: dict[str, int], word: str, count: int) -> None:
    if len(word) <= REMEMBERED_CHARS:
        if len(known) >= REMEMBERED:
            known.clear()
        known[word] = count


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of texts and of all their prefixes under one vocabulary.

    ``definition`` is the JSON text of the tokenizer. Its special strings count as one
    token wherever they stand in a text.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = functools.cache(lambda s: bytes(letters[c] for c in s))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = [as_bytes(t) for t in spec["model"]["vocab"] if t not in special]
        # Finds all tokens that end at each byte; its keys are the bytes as Latin-1 text.
        self.ending = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            self.ending.add_word(token.decode("latin-1"), (len(token), number))
        self.ending.make_automaton()
        self.adjacent: dict[int, bool] = {}
        self.parts: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def encode(self, piece: bytes) -> list[bytes]:
        """Tokens of one short pre-token by merging its best pair again and again."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            best, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if best == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stand_together(self, left: int, right: int) -> bool:
        """Whether an encoding can hold token ``right`` directly after ``left``."""
        if len(self.adjacent) >= REMEMBERED:
            self.adjacent.clear()
        pair = [self.tokens[left], self.tokens[right]]
        known = self.adjacent[left << 32 | right] = self.encode(b"".join(pair)) == pair
        return known

    def counts(self, piece: bytes) -> list[int]:
        """Token count at every byte prefix of a pre-token, the empty one included."""
        last, counts, adjacent = [-1] * (len(piece) + 1), [0] * (len(piece) + 1), self.adjacent.get
        for end, (size, token) in self.ending.iter(piece.decode("latin-1")):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before >= 0:
                    fits = adjacent(before << 32 | token)
                    if not (self.stand_together(before, token) if fits is None else fits):
                        continue
                last[end + 1] = token
                counts[end + 1] = counts[end + 1 - size] + 1
        return counts

    def piece_count(self, piece: str) -> int:
        known = self.pieces.get(piece)
        if known is None:
            known = self.counts(piece.encode())[-1]
            remember(self.pieces, piece, known)
        return known

    def word_count(self, word: str) -> int:
        return sum(map(self.piece_count, PIECE.findall(word)))

    def part_count(self, part: str) -> int | None:
        """Tokens of what stands between two spaces, with the space before it, or of a
        line break and the word after it. None if white space stands at its edge, which
        would belong to the next word or to other white space."""
        word = part if part[:1] == "\n" else f" {part}"
        if WHITE.match(word, 1) or WHITE.match(word, len(word) - 1) or len(word) < 2:
            return None
        known = sum(map(self.word_count, UNIT.findall(word)))
        remember(self.parts, part, known)
        return known

    def spans(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text cut at its special strings; true marks such a string."""
        at = 0
        for match in self.special.finditer(text) if self.special else ():
            yield text[at:match.start()], False
            yield match[0], True
            at = match.end()
        yield text[at:], False

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(1 if is_special else self.span_count(span) for span, is_special in self.spans(text))

    def span_count(self, span: str) -> int:
        first, *parts = span.replace("\n", " \n").split(" ")
        found = list(map(self.parts.get, parts))
        if None in found:
            found = [self.part_count(p) if n is None else n for p, n in zip(parts, found)]
        if None in found or not first or WHITE.search(first):  # irregular white space
            return sum(map(self.word_count, UNIT.findall(span)))
        return self.word_count(first) + sum(found)

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the text up to where its running count would pass ``budget``:
        whole words as far as they fit, then the longest fitting part of the next one."""
        at, left = 0, budget
        for span, is_special in self.spans(text):
            for word in [span] if is_special else UNIT.findall(span):
                size = 1 if is_special else self.word_count(word)
                if size > left:
                    return at if is_special else at + self.fitting_in_word(word, left)
                at, left = at + len(word), left - size
        return at

    def fitting_in_word(self, word: str, budget: int) -> int:
        at = 0
        for piece in PIECE.findall(word):
            counts = self.counts(piece.encode())
            if counts[-1] > budget:
                ends = [0]
                for char in piece:
                    ends.append(ends[-1] + len(char.encode()))
                fits = max(i for i, end in enumerate(ends) if counts[end] <= budget)
                # A contraction cut short is no longer one pre-token.
                return at + (fits if piece[0] != "'" else min(fits, 1))
            at, budget = at + len(piece), budget - counts[-1]
        return at


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """One counter for each vocabulary and Python worker."""
    return PrefixCounter(definition)


def count_tokens(df: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and ``fitting_chars``
    (characters of the text that fit the limit) to every row, in place of columns of
    these names.

    ``tokenizer`` is the path of a byte-level BPE definition in JSON. The driver reads it,
    so executors need no copy. A null text counts as an empty one: zero tokens. An empty
    table stays empty, and repeated rows each get their own counts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = counter(definition.value)
        for texts in batches:
            sizes = [own.count(t) for t in texts]
            fits = [len(t) if n <= limit else own.fitting(t, limit) for t, n in zip(texts, sizes)]
            yield pd.DataFrame({"n_tokens": sizes, "fitting_chars": fits}, dtype="int64")

    found = counted(F.coalesce(df[text], F.lit("")))
    kept = [df[c] for c in df.columns if c.lower() not in ("n_tokens", "over_limit", "fitting_chars")]
    rows = df.select(*kept, found.alias("fitting_chars"))
    return rows.select(*rows.columns[:-1], F.col("fitting_chars.n_tokens").alias("n_tokens"),
                       (F.col("fitting_chars.n_tokens") > limit).alias("over_limit"),
                       F.col("fitting_chars.fitting_chars").alias("fitting_chars"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes 1,024 tokens."""
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path, limit=1024).drop("text")

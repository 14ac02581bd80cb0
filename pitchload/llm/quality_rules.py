"""Rejecting poor texts by thresholds on length, symbols, stop words and repeated lines.

The table ``RULES`` is compiled into one projection of Spark functions; no user function
runs on the rows.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.storage import table
from pitchload.llm.text import SPACE_CLASS

SYMBOLS = r"[#*$%&|<>]"
#: Frequent short words of English, French, Spanish and German, in lower case: texts in
#: capitals and word lists hardly have any.
STOP_WORDS = ("the of and to in a is that for with "
              "le la les de des du et en un une que est dans "
              "el los las del y se por con su "
              "der die das den und zu von mit ist ein eine im").split()


@dataclass(frozen=True)
class Rule:
    """Bounds, both allowed, on ``measure`` for each unit of ``per``."""

    name: str
    measure: str
    per: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols for each word", "n_symbols", "n_words", most=0.1),
    Rule("stop words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def let(value: Column, use) -> Column:
    """Evaluate ``value`` once for a row and hand it to ``use``, which may refer to it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur twice or more, given all windows with
    their places in sorted order, so that equal ones are neighbours."""
    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: x["words"].eqNullSafe(F.get(ordered, i - 1)["words"])
                         | x["words"].eqNullSafe(F.get(ordered, i + 1)["words"]))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        gaps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    return let(windows, covered)


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``quality`` with the counts that the rules use."""
    own = "quality_"
    while any(c.lower().startswith(own) for c in df.columns):
        own = f"_{own}"  # names of columns in between, which the table may not have
    whole = F.coalesce(F.col(text), F.lit(""))
    stop = rf"(?<![^\x20\x09-\x0D])(?:{'|'.join(STOP_WORDS)})(?![^\x20\x09-\x0D])"
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = df.withColumns({own + "words": F.array_remove(F.split(whole, SPACE_CLASS + "+"), ""), own + "lines": lines})
    words = F.col(own + "words")
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(
        F.arrays_zip(F.slice(words, 1, count), F.slice(words, 2, count), F.slice(words, 3, count)).alias("words"),
        F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")).alias("place"))
    counts = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")), "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
        "n_lines": F.size(own + "lines"), "n_dup_lines": F.size(own + "lines") - F.size(F.array_distinct(own + "lines")),
        "n_stop_words": F.regexp_count(whole, F.lit(stop)),
    }
    # Sorted in a projection of its own, and named twice below so that it stays one: within a lambda's
    # arguments Spark would interpret the sort instead of compiling it.
    counted = split.select(*df.columns, *(v.cast("long").alias(own + k) for k, v in counts.items()), F.sort_array(windows).alias(own + "windows"))
    repeats = F.when(F.size(own + "windows") > 0, repeated_words(F.col(own + "windows"))).otherwise(0)
    quality = F.struct(*(F.col(own + k).alias(k) for k in counts), repeats.cast("long").alias("n_repeat_words"))
    return counted.select(*(c for c in df.columns if c.lower() != "quality"), quality.alias("quality"))


def passes(rules: tuple[Rule, ...], count) -> Column:
    """Whether a text keeps all bounds; ``count`` gives the column of a measure."""
    checks = [(count(r.measure) >= r.least * count(r.per)) & ((count(r.measure) <= r.most * count(r.per)) if r.most < float("inf") else F.lit(True))
              for r in rules]
    return functools.reduce(operator.and_, checks, F.lit(True))


def apply_rules(df: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: int = 50, text: str = "text") -> DataFrame:
    """Add the struct ``quality``: all counts, ``base_failed`` (under ``least_words`` words,
    or over ``most_repeated`` percent of the words in repeated windows of three) and ``kept``.

    A null text has no words and fails; an empty table stays empty; repeated rows get equal
    results; an existing column ``quality`` is replaced.
    """
    count = lambda name: F.col("quality")[name]
    failed = (count("n_words") < least_words) | (100 * count("n_repeat_words") > most_repeated * count("n_words"))
    return measured(df, text).withColumn("quality", F.col("quality").withField("base_failed", failed)
                                         .withField("kept", ~failed & passes(rules, count)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = apply_rules(table(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")
    return found.select("doc_id", *(F.col("quality")[name].alias(name) for name in names))

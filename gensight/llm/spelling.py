"""Grouping words that are spelled almost alike under their most frequent form.

Two words one letter apart have letter multisets that differ in at most two elements. The
elements are dealt to ``PARTS`` parts, so at least ``PARTS - 2`` parts are equal for such
words. Every word gets one signature for each choice of that many parts, and words with a
common signature are compared letter by letter: none is missed, few are compared in vain.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gensight.llm.batches import Scratch, code_points, mix

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5
PARTS = 7
LEFT_OUT = list(combinations(range(PARTS), 2))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: the runs of letters in all texts, A to Z in lower case, and how often they occur."""
    return docs.select(F.explode(F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))).alias("word")).groupBy(
        "word").agg(F.count("*").alias("n"))


def signatures(words: list[str]) -> np.ndarray:
    """One row per word with a signature for each two parts that are left out.

    The elements of a word are its letters with their number of earlier occurrences. A
    signature adds up the hashes of the elements outside the two parts.
    """
    lengths = np.array([len(word) for word in words])
    row, letter = np.repeat(np.arange(len(words)), lengths), code_points("".join(words)).astype(np.int64)
    order = np.lexsort((letter, row))
    letter = letter[order]
    first = np.flatnonzero((np.diff(letter, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    earlier = np.arange(len(letter)) - np.repeat(first, np.diff(first, append=len(letter)))
    element = mix((letter << 32 | earlier).astype(np.uint64))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (row, (mix(element) % np.uint64(PARTS)).astype(int)), element)
    total = parts.sum(axis=1)
    return np.stack([mix(total - parts[:, i] - parts[:, j] + np.uint64(k))
                     for k, (i, j) in enumerate(LEFT_OUT)], axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signatures(words: pa.Array) -> pa.Array:
    found = signatures(words.to_pylist())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(LEFT_OUT)),
                                    pa.array(found.view(np.int64).ravel()))


def _merged(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Sort-merge join of two tables that grow with the vocabulary.

    Spark judges their size by compressed files and leaves out the growth by ``explode``, so
    it would send tables of many times the broadcast limit through the driver.
    """
    return left.join(right.hint("merge"), on, how)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``, both ways: words that differ by one added, missing or replaced letter.

    ``words`` has unique, non-null values in ``word``.
    """
    keyed = words.select("word", F.explode(_signatures("word")).alias("signature"))
    other = keyed.withColumnRenamed("word", "near")
    close = F.levenshtein("word", "near", 1) == 1
    pairs = _merged(keyed, other, "signature").where((F.col("word") < F.col("near")) & close)
    pairs = pairs.select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: ``(word, form, root, n, n_near, form_n)``.

    Words are the runs of letters of all texts with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``. ``form`` is the most frequent of the ``n_near`` words one
    letter away, the first in code-point order of several, if it is at least ``ratio`` times
    as frequent as the word; else null. ``root`` is the last word reached by going from form
    to form, the word itself without a form. Null texts have no words; repeated rows count
    again. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    words = scratch.save(word_counts(docs, text).where(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = _merged(near_words(words), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = _merged(words, best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"))
    forms = scratch.save(forms, "forms")

    # A form is ``ratio`` times as frequent, so chains are short; every round doubles the steps taken.
    steps, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        steps = scratch.save(steps, f"steps-{turn}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if _merged(steps, further, "root", "left_semi").isEmpty():
            break
        steps = _merged(steps, further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        turn += 1
    scratch.remove("words", *(f"steps-{k}" for k in range(turn)))
    return _merged(forms, steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

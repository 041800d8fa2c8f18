"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad from the
make-up of the line and its neighbours. Its forward-backward marginals, averaged
with the lines' lengths as weights, are the document's score. Training takes
documents labelled as a whole: each line starts out with its document's label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.llm.batches import CHUNK_CHARS, code_points
from gensight.llm.crf import ChainCrf

# A document at or above this score is kept.
KEEP_AT = 0.3
# Texts of more lines are scored in pieces, which see some of the lines beside them.
PIECE_LINES = 1000
MARGIN_LINES = 50
# Character classes whose share of a line is a feature.
CLASSES = ("lower", "upper", "digit", "space", "comma or full stop", "exclamation or question",
           "bar", "bracket or quote", "other ASCII sign", "accented or non-Latin", "control")


def _class_table() -> np.ndarray:
    table = np.full(0x110000, 9, dtype=np.uint8)
    for code in range(128):
        c = chr(code)
        table[code] = (0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit()
                       else 3 if c.isspace() else 4 if c in ".," else 5 if c in "!?"
                       else 6 if c == "|" else 7 if c in "()[]{}\"'" else 8 if c.isprintable() else 10)
    return table


_CLASS: list[np.ndarray] = []


def _repeated_words(points: np.ndarray, blank: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per line, how many words are the same as the word before them."""
    inside = ~blank
    heads = np.flatnonzero(inside & np.concatenate([[True], blank[:-1]]))
    if not len(heads):
        return np.zeros(len(ends))
    tails = np.flatnonzero(inside & np.concatenate([blank[1:], [True]])) + 1
    # the code points of a word weighted by their places make up its hash
    points, inside = points[heads[0]:], inside[heads[0]:]
    place = np.arange(len(points)) - np.repeat(
        heads - heads[0], np.diff(heads, append=heads[0] + len(points)))
    hashed = np.add.reduceat(np.where(inside, points * (place * place + 31 * place + 7), 0),
                             heads - heads[0])
    same = np.zeros(len(heads), dtype=bool)
    same[1:] = (hashed[1:] == hashed[:-1]) & (np.diff(tails - heads) == 0)
    line = np.searchsorted(ends, heads)
    same[1:] &= line[1:] == line[:-1]
    return np.bincount(line[same], minlength=len(ends)).astype(float)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of ``texts``, lines per text, and characters per line.

    Every text has at least one line; an empty one has length 0.
    """
    if not _CLASS:
        _CLASS.append(_class_table())
    lines_of = np.array([t.count("\n") + 1 for t in texts], dtype=np.int64)
    points = code_points("\n".join(texts) + "\n")
    kinds = _CLASS[0][points]
    ends = np.flatnonzero(points == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    shares = np.empty((len(ends), len(CLASSES) + 5))
    whole = np.maximum(size, 1)
    for k in range(len(CLASSES)):
        shares[:, k] = np.add.reduceat((kinds == k), starts, dtype=np.int64) - (k == 3)
    words = shares[:, 3] + 1
    # square roots tell no sign from a few signs, which plain shares hardly do
    shares[:, : len(CLASSES)] = np.sqrt(shares[:, : len(CLASSES)] / whole[:, None])
    shares[:, -5] = np.sqrt(_repeated_words(points, kinds == 3, ends) / words)
    shares[:, -4] = np.minimum(size / words, 30) / 10
    shares[:, -3] = np.log1p(size) / 8
    shares[:, -2] = size == 0
    shares[:, -1] = 1
    # neighbours within the same text; the text's edge counts as a line of zeros
    before, after = np.zeros_like(shares), np.zeros_like(shares)
    before[1:], after[:-1] = shares[:-1], shares[1:]
    first = np.cumsum(lines_of) - lines_of
    before[first] = 0
    after[first + lines_of - 1] = 0
    return np.hstack([shares, before, after]), lines_of, size


def pieces(texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
    """``(text number, lines, first, last)``: stretches of at most ``PIECE_LINES`` lines of their own.

    Lines ``first`` to ``last`` of a stretch are its own; those around them, up to
    ``MARGIN_LINES`` on each side, are there as neighbours.
    """
    for k, text in enumerate(texts):
        if text.count("\n") < PIECE_LINES:
            yield k, text, 0, text.count("\n") + 1
            continue
        lines = text.split("\n")
        for start in range(0, len(lines), PIECE_LINES):
            shift = max(0, start - MARGIN_LINES)
            stop = min(start + PIECE_LINES, len(lines))
            yield k, "\n".join(lines[shift:stop + MARGIN_LINES]), start - shift, stop - shift


def score_texts(model: ChainCrf, texts: list[str]) -> np.ndarray:
    """The share of characters in good lines, by the lines' probabilities."""
    good, total = np.zeros(len(texts)), np.zeros(len(texts))

    def add(step: list[tuple[int, str, int, int]]) -> None:
        x, lines_of, size = line_features([lines for _, lines, _, _ in step])
        marginals = model.marginals(x, lines_of)[:, 1]
        weight = np.where(size > 0, size, 1e-6)
        first = np.cumsum(lines_of) - lines_of
        text, start, stop = (np.array([part[k] for part in step]) for k in (0, 2, 3))
        place = np.arange(len(size)) - np.repeat(first, lines_of)
        weight = weight * ((place >= np.repeat(start, lines_of)) & (place < np.repeat(stop, lines_of)))
        np.add.at(good, text, np.add.reduceat(marginals * weight, first))
        np.add.at(total, text, np.add.reduceat(weight, first))

    step, cost = [], 0
    for piece in pieces(texts):
        step.append(piece)
        # a line's features take as much memory as some characters
        cost += len(piece[1]) + 20 * piece[3]
        if cost > CHUNK_CHARS:
            add(step)
            step, cost = [], 0
    if step:
        add(step)
    return np.clip(good / total, 0, 1)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          label: str = "quality", max_rows: int = 4000, max_chars: int = 100_000) -> ChainCrf:
    """Fit the line model on the texts of at most ``max_rows`` labelled documents.

    A hash of the id sets which rows of ``labels`` those are. Null labels and null texts are
    not learned from; texts over ``max_chars`` only where a label has no others, and then the
    ten shortest. Without any usable row the model scores every text 0.5.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    size = F.length("text")
    known = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("text is not null").join(
        F.broadcast(sample), "id")
    rows = known.select("id", "label", F.when(size <= max_chars, F.col("text")).alias("text")).toPandas()
    short = rows[rows["text"].notna()]
    for missing in set(rows["label"]) - set(short["label"]):
        long = known.where(F.col("label") == missing).orderBy(size, "id").limit(10)
        short = pd.concat([short, long.select("id", "label", "text").toPandas()])
    rows = short.sort_values(["id", "label"])
    if rows.empty:
        width = line_features([""])[0].shape[1]
        return ChainCrf(np.zeros((width, 2)), np.zeros((2, 2)))
    x, lines_of, size = line_features(rows["text"].tolist())
    labels = np.repeat((rows["label"].to_numpy() > 0).astype(np.int64), lines_of)
    # documents count alike, however many lines they have, and so do both labels
    label_of = labels[np.cumsum(lines_of) - 1]
    share = np.bincount(label_of, minlength=2) / len(label_of)
    return ChainCrf.fit(x, labels, lines_of, 2, l2=1e-6, steps=200,
                        chain_weights=1 / lines_of / np.maximum(share[label_of], 1e-9))


def scorer(model: ChainCrf) -> Callable[[Column], Column]:
    """A column function: text -> score from 0 to 1, higher for better text.

    Null counts as an empty text; an empty text has one empty line and gets the
    model's score for that.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(model, texts.fillna("").tolist()))

    return score

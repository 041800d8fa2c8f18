"""Language identification by character language models.

One interpolated Kneser-Ney model per language, all kept in the same sorted hash
arrays: one array of n-gram hashes per order, with a column of log-probabilities
for each language beside it. A text gets the language whose model needs the
fewest nats per character for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gensight.llm.batches import chunks, code_points

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Characters looked at together; with four orders and all languages this takes some 100 MB.
STEP_CHARS = 400_000
_START = " " * (ORDER - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS: list[np.ndarray] = []


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one blank between words, and symbols per text.

    Each text starts with ``ORDER - 1`` blanks, so nothing depends on the text before it.
    """
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    points = code_points("".join(_START + t.lower() for t in texts))
    sizes = np.array([len(t.lower()) + len(_START) for t in texts], dtype=np.int64)
    letter = _LETTERS[0][points]
    heads = np.cumsum(sizes) - sizes
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for k in range(len(_START)):
        keep[heads + k] = True
    return np.where(letter, points, 32)[keep].astype(np.uint64), np.add.reduceat(keep, heads, dtype=np.int64)


def _hashes(points: np.ndarray) -> list[np.ndarray]:
    """For n = 1 .. ORDER, a hash of the n symbols that end at each place."""
    out = [points + np.uint64(1)]
    with np.errstate(over="ignore"):
        for n in range(1, ORDER):
            longer = out[0].copy()
            longer[1:] += out[-1][:-1] * _STEP
            out.append(longer)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Models:
    """``keys[n]``, ``logs[n]``: n-gram hashes and log-probabilities by language;
    ``contexts[n]``, ``backoff[n]``: hashes of what precedes, and the log weight of the
    shorter n-gram after it."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    uniform: float = -6.0
    sharpness: float = 1.0
    worst: np.ndarray | None = None

    def logp(self, grams: list[np.ndarray], before: list[np.ndarray], order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(grams[0]), len(self.languages)), self.uniform, dtype=np.float32)
        at, hit = _find(self.keys[order], grams[order])
        out = self.logs[order][at]
        miss = np.flatnonzero(~hit)
        if len(miss):
            shorter = self.logp([g[miss] for g in grams], [b[miss] for b in before], order - 1)
            at, known = _find(self.contexts[order], before[order][miss])
            out[miss] = shorter + np.where(known[:, None], self.backoff[order][at], 0)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol under each language's model, and letters of each text."""
        out = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), dtype=np.int64)
        for a, b in chunks(texts, STEP_CHARS):
            points, sizes = symbols(texts[a:b])
            grams = _hashes(points)
            logs = self.logp(grams, _before(grams), ORDER - 1)
            heads = np.cumsum(sizes) - sizes
            for k in range(len(_START)):
                logs[heads + k] = 0
            own = np.maximum(sizes - len(_START), 1)
            out[a:b] = -np.add.reduceat(logs, heads, axis=0, dtype=np.float64) / own[:, None]
            letters[a:b] = np.add.reduceat(points != 32, heads, dtype=np.int64)
        return out, letters


def _before(grams: list[np.ndarray]) -> list[np.ndarray]:
    """Hash of the symbols before each n-gram's last one (0 for single symbols)."""
    blank = np.zeros(1, dtype=np.uint64)
    return [np.zeros_like(grams[0]), *(np.concatenate([blank, g[:-1]]) for g in grams[:-1])]


@dataclass
class Grams:
    """Different longest n-grams of some texts: hashes of their ends by order, what precedes, counts."""

    ends: list[np.ndarray]
    before: list[np.ndarray]
    count: np.ndarray

    def merged(self) -> Grams:
        """Each n-gram once, with its total count."""
        _, one, same = np.unique(self.ends[-1], return_index=True, return_inverse=True)
        return Grams([e[one] for e in self.ends], [b[one] for b in self.before],
                     np.bincount(same, weights=self.count, minlength=len(one)))


def _joined(parts: list[Grams]) -> Grams:
    return Grams([np.concatenate(e) for e in zip(*(p.ends for p in parts))],
                 [np.concatenate(b) for b in zip(*(p.before for p in parts))],
                 np.concatenate([p.count for p in parts]))


def count_grams(texts: list[str]) -> Grams:
    """N-grams of ``texts``, gathered step by step so that only different ones are held."""
    found: list[Grams] = []
    for a, b in chunks(texts, STEP_CHARS):
        points, sizes = symbols(texts[a:b])
        ends = _hashes(points)
        before = _before(ends)
        # a text's leading blanks only serve as what precedes
        whole = np.ones(len(points), dtype=bool)
        whole[((np.cumsum(sizes) - sizes)[:, None] + np.arange(len(_START))).ravel()] = False
        step = Grams([e[whole] for e in ends], [p[whole] for p in before], np.ones(whole.sum()))
        found = [_joined([*found, step.merged()]).merged()]
    return found[0]


def fit(texts: list[str], langs: list[str]) -> Models:
    """Kneser-Ney models of every language in ``langs``, calibrated on a tenth of the texts."""
    names = sorted(set(langs))
    lang = np.searchsorted(names, langs)
    held = np.arange(len(texts)) % 10 == 9
    if not set(lang[held]) == set(lang[~held]) or len(texts) < 50:
        held[:] = False
    models = Models(names)
    seen = [count_grams([t for t, own, h in zip(texts, lang, held) if own == k and not h])
            for k in range(len(names))]
    every = _joined(seen)
    models.uniform = -float(np.log(max(2, len(np.unique(every.ends[0])) + 1)))
    for order in range(ORDER):
        # any occurrence tells the context and the shorter n-grams of an n-gram
        keys, one = np.unique(every.ends[order], return_index=True)
        contexts, context_of = np.unique(every.before[order][one], return_inverse=True)
        shorter = np.exp(models.logp([e[one] for e in every.ends[:order + 1]],
                                     [b[one] for b in every.before[:order + 1]], order - 1))
        probs, weights = np.empty((len(keys), len(names))), np.empty((len(contexts), len(names)))
        for k, own in enumerate(seen):
            counted, times = own.ends[order], own.count
            if order < ORDER - 1:
                # shorter n-grams count once for each different symbol before them
                _, first = np.unique(own.ends[order + 1], return_index=True)
                counted, times = counted[first], None
            count = np.bincount(np.searchsorted(keys, counted), weights=times, minlength=len(keys))
            total = np.bincount(context_of, weights=count, minlength=len(contexts))
            kinds = np.bincount(context_of, weights=count > 0, minlength=len(contexts))
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            probs[:, k] = (np.maximum(count - DISCOUNT, 0) / np.maximum(total[context_of], 1)
                           + rest[context_of] * shorter[:, k])
            weights[:, k] = rest
        models.keys.append(keys)
        models.logs.append(np.log(probs).astype(np.float32))
        models.contexts.append(contexts)
        models.backoff.append(np.log(weights).astype(np.float32))
    _calibrate(models, [t for t, h in zip(texts, held) if h], lang[held])
    return models


def _calibrate(models: Models, texts: list[str], truth: np.ndarray) -> None:
    """Set how sharply scores react, and the entropy beyond which a text is rejected."""
    models.worst = np.full(len(models.languages), np.inf)
    if not texts:
        models.sharpness = 10.0
        return
    entropy, letters = models.entropies(texts)
    best = entropy[np.arange(len(truth)), truth]
    fits = [np.log(_shares(entropy * s)[np.arange(len(truth)), truth] + 1e-9).mean()
            for s in (1, 2, 4, 8, 16, 32)]
    models.sharpness = float((1, 2, 4, 8, 16, 32)[int(np.argmax(fits))])
    for k in range(len(models.languages)):
        own = best[(truth == k) & (letters >= 20)]
        if len(own):
            models.worst[k] = np.quantile(own, 0.99) + 0.5


def _shares(costs: np.ndarray) -> np.ndarray:
    e = np.exp(costs.min(axis=1, keepdims=True) - costs)
    return e / e.sum(axis=1, keepdims=True)


def sample(rows: DataFrame, per_language: int) -> DataFrame:
    """``per_language`` rows of each ``lang``, or all it has, those with the lowest ``draw``.

    Draws are counted by their number of binary digits first. Only those short enough to
    matter, about twice the rows asked for, are then ranked, however many rows there are.
    """
    digits = F.length(F.bin("draw"))
    shorter = Window.partitionBy("lang").orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)
    needed = (rows.groupBy("lang", digits.alias("digits")).count()
              .withColumn("fewer", F.coalesce(F.sum("count").over(shorter), F.lit(0)))
              .where(F.col("fewer") < per_language).select("lang", "digits"))
    order = Window.partitionBy("lang").orderBy("draw", "text")
    return (rows.withColumn("digits", digits).join(F.broadcast(needed), ["lang", "digits"], "left_semi")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows_per_language: int = 1000, max_rows: int = 10_000, max_chars: int = 20_000) -> Models:
    """Fit on at most ``rows_per_language`` texts of each language and about ``max_rows`` in all.

    A hash of ``key`` and text draws the rows, so that copies of one text are not drawn
    together; the models never see the key. Texts over ``max_chars`` are drawn last, ten of
    a language at most. Rows without a letter or language are not learned from; without any
    other row the models know no language.
    """
    long = F.length("text") > max_chars
    draw = F.shiftrightunsigned(F.xxhash64(key, text), 2) + F.when(long, F.lit(2 ** 62)).otherwise(F.lit(0))
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), draw.alias("draw")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    n_languages = rows.select("lang").distinct().count()
    if not n_languages:
        return Models([])
    each = min(rows_per_language, max(10, max_rows // n_languages))
    drawn = sample(rows, each).where(~long | (F.col("place") <= 10)).orderBy("place", "lang")
    drawn = drawn.select("text", "lang").toPandas()
    return fit(drawn["text"].tolist(), drawn["lang"].tolist())


def identify(models: Models, texts: list[str]) -> pd.DataFrame:
    if not models.languages:
        return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "cross_entropy": 0.0, "rejected": True})
    entropy, letters = models.entropies(texts)
    best = entropy.argmin(axis=1)
    here = np.arange(len(texts))
    known = letters > 0
    names = np.array([*models.languages, UNKNOWN], dtype=object)
    return pd.DataFrame({
        "lang": names[np.where(known, best, len(models.languages))],
        "score": np.where(known, _shares(entropy * models.sharpness)[here, best], 0.0),
        "cross_entropy": np.where(known, entropy[here, best], 0.0),
        "rejected": ~known | (entropy[here, best] > models.worst[best]),
    })


def identifier(models: Models) -> Callable[[Column], Column]:
    """A column function: text -> ``(lang, score, cross_entropy, rejected)``.

    ``lang`` is the best-fitting language even where ``rejected`` says that the text
    fits none well; a null text or one without letters is ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double, cross_entropy double, rejected boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield identify(models, texts.fillna("").tolist())

    return language

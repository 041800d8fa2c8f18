"""Allow and block rules for web addresses, looked up in a cascade of Bloom filters.

The rules' keys are encoded in a first filter; its false positives among all keys that
the corpus can ask for are encoded in a second, the false positives of that among the
listed keys in a third, and so on until none are left. Lookups of corpus keys are then
exact, and need no join: the filters travel with the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.llm.batches import mix, written

# Bits per block of Spark's bitmap functions.
BLOCK_BITS = 32768
# All filters of a cascade together stay below this, so they can be sent to every task.
MAX_FILTER_MB = 512
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


@dataclass
class Filter:
    bits: np.ndarray
    size: int
    hashes: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Bit numbers of each key, one row per key."""
        seeds = np.arange(1, self.hashes + 1, dtype=np.uint64)
        with np.errstate(over="ignore"):
            spread = mix(keys.astype(np.int64).view(np.uint64)[:, None]
                         + seeds * np.uint64(0x9E3779B97F4A7C15) * np.uint64(self.size | 1))
        return (spread % np.uint64(self.size)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return ((self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


@dataclass
class Cascade:
    filters: list[Filter]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key of the universe is listed."""
        listed = np.zeros(len(keys), dtype=bool)
        left = np.arange(len(keys))
        for level, one in enumerate(self.filters):
            # a key that a level does not hold belongs to the other side
            left = left[one.holds(keys[left])]
            listed[left] = level % 2 == 0
        return listed


def _encode(keys: DataFrame, own: int, other: int) -> Filter:
    """A filter of the column ``key``, sized for ``own`` keys against ``other`` foreign ones."""
    rate = min(0.5, 0.7 * own / max(other, 1))
    hashes = max(1, round(math.log2(1 / rate)))
    size = max(64, math.ceil(own * hashes / math.log(2)))
    if size > MAX_FILTER_MB * 8e6:
        raise ValueError(f"{own} listed keys need a filter of over {MAX_FILTER_MB} MB; "
                         "judge the addresses with a part of the rules at a time")
    blank = Filter(np.zeros(size // 8 + 1, dtype=np.uint8), size, hashes)

    @F.pandas_udf("array<long>")
    def places(batch: pd.Series) -> pd.Series:
        return pd.Series(list(blank.places(batch.to_numpy())))

    # the bitmap functions count places from 1
    place = F.explode(F.transform(places("key"), lambda n: n + 1))
    blocks = (keys.select(place.alias("place"))
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    whole = np.zeros(-(-size // BLOCK_BITS) * BLOCK_BITS // 8, dtype=np.uint8)
    for block, bits in blocks.toLocalIterator():
        start = (block - 1) * BLOCK_BITS // 8
        whole[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return Filter(whole, size, hashes)


def cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    Both have one ``long`` column ``key``. Keys outside the universe have no defined
    answer. No listed key in the universe gives an empty cascade, which holds nothing.
    """
    universe = written(universe.select("key").where("key is not null").distinct())
    inside = written(universe.join(listed.select("key"), "key", "left_semi"))
    outside = universe.join(listed.select("key"), "key", "left_anti")
    filters: list[Filter] = []
    encoded, others = inside, outside
    n_encoded, n_others = inside.count(), universe.count() - inside.count()
    while n_encoded:
        one = _encode(encoded, n_encoded, n_others)
        filters.append(one)
        holds = F.pandas_udf(lambda keys, one=one: pd.Series(one.holds(keys.to_numpy())), "boolean")
        wrong = written(others.where(holds("key")))
        encoded, others = wrong, encoded
        n_encoded, n_others = wrong.count(), n_encoded
    return Cascade(filters)


def _keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule key that could fit an address, the longest first, then the longest host."""
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
        lambda n: F.struct((-F.length(h) - n).alias("rank"), n.alias("n"),
                           F.concat(h, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url",
          default: str = "allow") -> DataFrame:
    """``(<id_column>, host, path, rule, verdict)`` for every page.

    ``rules`` has ``(host, path, verdict)``, the verdict ``allow`` or ``block``. A rule fits
    its host and all hosts below it where the address's path starts with the rule's. The
    longest fitting rule decides, of equally long ones that with the longer host; a rule
    given both ways blocks. Without a fitting rule ``rule`` is null and the verdict is
    ``default``. A null address or one without ``://`` has an empty host and path.
    """
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    parts = pages.select(F.col(id_column), F.coalesce(url, F.lit("")).alias("url")).select(
        id_column, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not shape["lengths"]:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    asked = parts.withColumn("keys", _keys(F.col("host"), F.col("path"), shape["labels"],
                                           sorted(shape["lengths"])))
    universe = asked.select(F.explode(F.array_distinct("keys")).alias("text")).distinct().select(
        F.xxhash64("text").alias("key"))
    keyed = rules.select(F.xxhash64(F.concat("host", "path")).alias("key"), "verdict")
    blocked = cascade(keyed.where("verdict = 'block'"), universe)
    allowed = cascade(keyed.where("verdict = 'allow'"), universe)

    @F.pandas_udf("struct<place:int,block:boolean>")
    def first_rule(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for lists in batches:
            sizes = lists.map(len).to_numpy()
            keys = np.concatenate([np.zeros(0, np.int64), *lists])
            block = blocked.holds(keys)
            hits = np.flatnonzero(block | allowed.holds(keys))
            row, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hits], return_index=True)
            place, verdict = np.zeros(len(sizes), dtype=np.int32), np.zeros(len(sizes), dtype=bool)
            place[row] = hits[first] - (np.cumsum(sizes) - sizes)[row] + 1
            verdict[row] = block[hits[first]]
            yield pd.DataFrame({"place": place, "block": verdict})

    found = asked.withColumn("found", first_rule(F.transform("keys", lambda k: F.xxhash64(k))))
    return found.select(
        id_column, "host", "path",
        F.when(F.col("found.place") > 0, F.get("keys", F.col("found.place") - 1)).alias("rule"),
        F.when(F.col("found.place") == 0, default)
        .otherwise(F.when(F.col("found.block"), "block").otherwise("allow")).alias("verdict"))

"""Dropping lines that many documents share, such as menus, notices and signatures.

How many documents hold a line is counted batch by batch. Every batch leaves a sorted
run of line hashes and counts; every few runs are merged into one of the next level, so
their number grows with the logarithm of the number of batches. Lines that a run already
knows to be common need no more counting: a new batch is anti-joined with them first.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.llm.batches import Scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_DOCS = 10
MERGE_EVERY = 4
HASH = ["high", "low"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    """The lines of a text without white space around them and with small letters a to z."""
    return F.transform(_lines(F.translate(text, ascii_uppercase, ascii_lowercase)),
                       lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hash(value: Column | str, names: list[str] = HASH) -> list[Column]:
    """128 bits in two columns: too many for two of a trillion lines to share them."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(value, F.lit(1)).alias(names[1])]


class LineRuns:
    """Counts of documents per line hash, in sorted runs by level.

    A run holds ``(high, low, docs, common)``. ``common`` lines have reached ``min_docs``;
    later batches don't count them again. Run ``(first, last)`` stands for these batches.
    """

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, merge_every: int = MERGE_EVERY):
        self.scratch = Scratch(spark)
        self.min_docs, self.merge_every = min_docs, merge_every
        self.runs: dict[tuple[int, int], DataFrame] = {}

    def _save(self, counts: DataFrame, first: int, last: int) -> None:
        order = ["common", *HASH]
        self.runs[first, last] = self.scratch.save(counts.sortWithinPartitions(*order), f"{first}-{last}")

    def _merged(self, runs: Iterable[DataFrame]) -> DataFrame:
        total = reduce(DataFrame.union, runs).groupBy(*HASH).agg(
            F.sum("docs").alias("docs"), F.max("common").alias("common"))
        return total.withColumn("common", F.col("common") | (F.col("docs") >= self.min_docs))

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count the lines of one more batch of documents."""
        lines = docs.select(F.explode(F.array_distinct(_keys(F.col(text)))).alias("key")).where("key != ''")
        counts = lines.groupBy(*_hash("key")).agg(F.count("*").alias("docs"))
        if self.runs:
            known = reduce(DataFrame.union, self.runs.values()).where("common")
            counts = counts.join(known, HASH, "left_anti")
        batch = max((last for _, last in self.runs), default=-1) + 1
        self._save(counts.withColumn("common", F.col("docs") >= self.min_docs), batch, batch)
        size = self.merge_every
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            parts = [run for run in self.runs if run[0] >= first]
            merged = self._merged(self.runs[run] for run in parts)
            for run in parts:
                del self.runs[run]
            self._save(merged, first, batch)
            self.scratch.remove(*(f"{a}-{b}" for a, b in parts))
            size *= self.merge_every

    def common(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents of all batches.

        Ends the counting: the runs are removed.
        """
        found = self.scratch.save(self._merged(self.runs.values()).where("common").select(*HASH), "common")
        self.scratch.remove(*(f"{a}-{b}" for a, b in self.runs))
        self.runs = {}
        return found


def drop_common_lines(docs: DataFrame, batches: Iterable[DataFrame] | None = None, text: str = "text",
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``; columns of those names are replaced.

    Lines end at ``\\n``. They are the same line if they are equal without white space at
    their ends and with letters A to Z in lower case. Lines found in at least ``min_docs``
    documents go from every document; empty ones always stay. A null text counts as one
    empty line; repeated rows count as documents of their own. An empty table gives an
    empty result.

    ``batches`` are the parts of ``docs`` to count one after the other, all at once if not
    given. Ids are not used: places of common lines are found per text.
    """
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in [docs] if batches is None else batches:
        runs.add(batch, text)
    source = ["__text_high", "__text_low"]
    body = F.coalesce(F.col(text), F.lit(""))
    places = docs.select(*_hash(body, source), F.posexplode(_keys(F.col(text))).alias("place", "key"))
    hits = places.select(*source, "place", *_hash("key")).join(runs.common(), HASH, "left_semi")
    hits = runs.scratch.save(hits.groupBy(*source).agg(F.collect_set("place").alias("__places")), "places")

    rows = docs.select("*", *_hash(body, source)).join(hits, source, "left")
    # the one-element arrays make Spark split each text once, not once for every line
    kept = F.transform(F.array(_lines(F.col(text))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places")),
        lambda place: F.get(lines, place)), "\n"))
    return rows.withColumns({
        "kept_text": F.when(F.isnull("__places"), body).otherwise(kept[0]),
        "n_lines": F.size(_lines(F.col(text))).cast("long"),
        "n_dropped": F.coalesce(F.size("__places"), F.lit(0)).cast("long"),
    }).drop(*source, "__places")

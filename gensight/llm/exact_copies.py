"""Exact duplicates by progressive refinement, with built-in functions only.

Documents are told apart by the cheapest trait first: the length of the text
without white space, then a hash of its beginning, then a digest of all of it. Only
documents that share the first two with another one are read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.llm.batches import ROW, numbered, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 64


def squeezed(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that have the same ``keys`` as at least one other row."""
    several = rows.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    return rows.join(several, keys, "left_semi")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(<id_column>, keep_id, group_size)``.

    Texts are copies when they are equal without white space; null counts as empty,
    and all empty texts are copies of each other. ``keep_id`` is the document of the
    group with the longest original text, of those the one with the smallest id, null
    being the largest. Rows that repeat an id count as documents of their own. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    return groups(numbered(docs.select(id_column, text)), id_column, text).select(
        id_column, "keep_id", "group_size")


def groups(rows: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``exact_copies`` of numbered rows, with their ``ROW`` and whether the row is the ``kept`` one."""
    source = rows.select(F.col(ROW).alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    bare = squeezed(F.col("text"))
    traits = written(source.select(
        "row", "id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.length(bare).alias("size"),
        F.xxhash64(F.substring(bare, 1, HEAD_CHARS)).alias("head")))
    alike = _shared(_shared(traits, ["size"]), ["size", "head"]).select("row", "chars")
    digests = written(source.join(alike, "row").select("row", "id", "chars", F.sha2(bare, 256).alias("digest")))
    copies = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("longest"), F.isnull("id").alias("nameless"), "id", "row"))
        .alias("best"))
    grouped = digests.join(copies, "digest").select("row", "best", "group_size")
    alone = F.isnull("group_size")
    return traits.select("row", "id").join(grouped, "row", "left").select(
        F.col("row").alias(ROW), F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"))

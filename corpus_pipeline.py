"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, sf_dir). Their results are written to the
shared checkpoint folder and read again by the next stage. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.llm import exact_copies, near_copies, packing, personal_data, quality, queries
from gensight.llm.batches import ROW, numbered, table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model does not reject."""
    score = quality.scorer(queries.quality_model(spark, sf_dir))
    return docs.where(score("text") >= quality.KEEP_AT)


def _kept(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups.where("kept").select(ROW), ROW, "left_semi").drop(ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    rows = numbered(docs)
    return _kept(rows, exact_copies.groups(rows))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    rows = numbered(docs)
    return _kept(rows, near_copies.groups(rows))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind, and their new lengths."""
    found = personal_data.finder(personal_data.train())
    redacted = docs.withColumn("text", found("text")["redacted"])
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of fixed length."""
    return packing.pack(packing.cut(docs, queries.vocabulary(queries.BYTE_RANKS)))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

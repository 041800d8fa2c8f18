"""The text operators over landed tables, one result row per document, page or vector.

Each job is ``job(spark, base)`` with ``base`` a folder of ``<table>.parquet``. Vocabulary
files are taken from the folder that ``TOKENIZER_DIR`` names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.llm import (common_lines, exact_copies, language, main_text, near_copies, near_vectors, packing,
                          personal_data, quality, sentence_pieces, token_links, url_rules)
from gensight.llm.batches import ROW, fold, numbered, table
from gensight.llm.crf import ChainCrf

# Host, start of the path, and what to do with the addresses below them.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, base: str) -> ChainCrf:
    """The line model, learned from labelled documents outside the held-out fifth."""
    labels = table(spark, base, "labels").where(fold("doc_id", 5) != 0)
    return quality.train(table(spark, base, "documents"), labels)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    score = quality.scorer(quality_model(spark, base))
    return (table(spark, base, "documents")
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_AT).cast("int")))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and spans in code points."""
    found = personal_data.finder(personal_data.train())
    return (table(spark, base, "documents").select("doc_id", found("text").alias("found"))
            .select("doc_id", *(f"found.n_{kind}" for kind in personal_data.KINDS),
                    F.sha2("found.plain", 256).alias("base_sha256"), "found.spans"))


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned outside the held-out third."""
    docs = table(spark, base, "documents")
    held_out = fold("doc_id", 3) == 1
    identify = language.identifier(language.train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.cross_entropy", "found.rejected")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, base, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def vector_links(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate embeddings of the same label; the smallest id of each group is kept."""
    return near_vectors.near_vectors(table(spark, base, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group is kept."""
    return near_copies.groups(numbered(table(spark, base, "documents").select("doc_id", "text"))).drop(ROW)


def document_pieces(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and decoded text, and the source bytes of each piece."""
    fingerprint = sentence_pieces.fingerprinter(vocabulary(PIECE_MODEL, folder))
    return table(spark, base, "documents").select("doc_id", fingerprint("text").alias("found")).select(
        "doc_id", "found.*")


def packed_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Place of every document's token pieces in training sequences."""
    pieces = packing.cut(table(spark, base, "documents"), vocabulary(BYTE_RANKS, folder))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents equal but for white space; the longest original is kept."""
    docs = numbered(table(spark, base, "documents").select("doc_id", "text"))
    digests = docs.select(ROW, F.sha2(exact_copies.squeezed(F.col("text")), 256).alias("text_sha256"))
    return (exact_copies.groups(docs).join(digests, ROW)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages may be used, by the address rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, base, "pages"), rules)


def document_common_lines(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Every document without the lines that at least ten documents share.

    The table's files are counted in ``batches`` parts, as they would be when they land
    one after the other.
    """
    docs = table(spark, base, "documents").select("doc_id", "text")
    files = sorted(docs.inputFiles())
    parts = [spark.read.schema(docs.schema).parquet(*files[k::batches]) for k in range(min(batches, len(files)))]
    return common_lines.drop_common_lines(docs, parts).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_links(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_links.token_links(
        table(spark, base, "documents"), vocabulary(BYTE_RANKS, folder), vocabulary(PIECE_MODEL, folder),
        digest=True).withColumnRenamed("groups", "groups_sha256")

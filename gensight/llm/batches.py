"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight import settings

# Characters that one vectorised step looks at; bounds a Python worker's memory.
CHUNK_CHARS = 2_000_000
# Column with the numbers that ``numbered`` gives to rows.
ROW = "__row"


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges ``(from, to)`` of ``texts`` holding about ``limit`` characters each.

    A text is never split, so one longer than ``limit`` is a range of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder and read back.

    Cuts the lineage with files that every executor can read again, so losing an
    executor costs no recomputation of the steps before.
    """
    spark = df.sparkSession
    path = f"{settings.checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in column ``ROW``.

    Ids may be null or repeated; the numbers are neither. They are written once, as
    computing the rows again could number them differently.
    """
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables in a folder of their own below the shared checkpoint folder.

    ``save`` computes a table once and reads it back, which cuts its lineage; ``remove``
    deletes tables that nothing reads any more. Only tables saved here can be removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{settings.checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
        self.names: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        for name in self.names.intersection(names):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.names.remove(name)

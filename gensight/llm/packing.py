"""Packing tokenised documents into training sequences of fixed length.

Bounded-space best fit: each packing task keeps a fixed number of sequences open,
filed by their free space, with one bit per amount of free space that has an open
sequence. A piece goes where it leaves the least room; when too many are open, the
fullest is closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.llm.byte_tokens import byte_tokens

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024


class OpenSequences:
    """Sequences with room left, found by free space through a bitset."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.capacity, self.most = capacity, most
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.n_open = self.opened = 0

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        self.n_open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens (at most the capacity)."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.n_open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.bits |= 1 << left
            self.n_open += 1
        return number, self.capacity - free


def cut(docs: DataFrame, ranks: str, id_column: str = "doc_id", text: str = "text",
        end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces: ``(<id_column>, piece, start, length, ids)``, ids as 32-bit bytes.

    Every text, null counting as empty, gets ``end_id`` after its last token. A
    document of more than ``capacity`` tokens is cut into full pieces, of which the
    first may be shorter. ``ranks`` is the vocabulary's rank file.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_tokens(ranks).ids_with_ends
        for batch in batches:
            rows = []
            for key, body in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(body or ""), end_id], "<u4")
                total = len(ids)
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    rows.append((key, piece, start, stop - start, ids[start:stop].tobytes()))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInPandas(pieces, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_column))


def pack(pieces: DataFrame, id_column: str = "doc_id", capacity: int = SEQUENCE_TOKENS,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (unique ``<id_column>, piece``; a ``length`` of 1 to ``capacity``) with
    ``sequence_id`` and ``offset``; columns of those names are replaced.

    Pieces are dealt to tasks by id, in as many tasks as their size asks for. Each
    packs on its own in an order that a hash of the id sets, so a task that runs again
    packs alike.
    """
    pieces = pieces.drop("sequence_id", "offset")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 40
        bins = OpenSequences(capacity, most_open)
        for batch in batches:
            at = [bins.place(int(n)) for n in batch["length"]]
            yield batch.assign(sequence_id=[task + number for number, _ in at],
                               offset=[offset for _, offset in at])

    return (pieces.hint("rebalance", id_column)
            .sortWithinPartitions(F.xxhash64(id_column), id_column, "piece")
            .mapInPandas(place, f"{fields}, sequence_id long, offset long"))

"""Which tokens of two vocabularies stand for the same text.

Both vocabularies cut a text's bytes into tokens. Tokens and bytes form a sparse
incidence matrix for each vocabulary, and the product of one with the other's transpose
holds the bytes that two tokens share. Where both vocabularies end a token, a new group of
tokens begins; the product of the token-group matrices links the tokens within a group.

Links are counted by pairs of token ids in the whole corpus. Documents are handled in
blocks of bounded size, and a pair leaves its block once, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensight.llm.batches import Scratch, chunks
from gensight.llm.byte_tokens import byte_tokens

BLANK = "▁"
# Characters of text in a block, and products that are worked out at once.
BLOCK_CHARS = 1_000_000
PRODUCTS = 4_000_000


class Csr(NamedTuple):
    """A sparse matrix by rows: row ``r`` holds ``values[starts[r]:starts[r + 1]]`` in ``columns``."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of the values of each."""
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def csr(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> Csr:
    """The matrix that counts how often each place is given."""
    keys, values = summed(rows.astype(np.int64) * n_columns + columns, np.ones(len(rows), np.int64))
    return Csr(np.searchsorted(keys, np.arange(n_rows + 1) * n_columns), keys % n_columns, values)


def product(a: Csr, b: Csr, n_columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``a @ b``, row by row.

    Each value of ``a`` scales the row of ``b`` that its column names (Gustavson's
    algorithm). The scaled rows are added up in portions of bounded size.
    """
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PRODUCTS, side="right")))
        part = sizes[start:stop]
        at = np.arange(part.sum()) + np.repeat(b.starts[a.columns[start:stop]] - (np.cumsum(part) - part), part)
        new_keys = np.repeat(rows[start:stop], part) * n_columns + b.columns[at]
        new_keys, new_values = summed(new_keys, np.repeat(a.values[start:stop], part) * b.values[at])
        keys, values = summed(np.concatenate([keys, new_keys]), np.concatenate([values, new_values]))
        start = stop
    return keys // n_columns, keys % n_columns, values


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of both sides that share bytes, and how many, in text order.

    The sizes are those of the tokens in bytes; both sides cover the same bytes.
    """
    size = int(a_sizes.sum())
    ones = np.ones(size, np.int64)
    token_bytes = Csr(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(size), ones)
    byte_tokens_ = Csr(np.arange(size + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
    return product(token_bytes, byte_tokens_, max(len(b_sizes), 1))


def shared_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of both sides. A group ends where both sides end a token."""
    a, b, _ = overlaps(a_sizes, b_sizes)
    # of two overlaps in a row, one token is the same unless both sides end between them
    groups = np.cumsum((np.diff(a, prepend=-1) != 0) & (np.diff(b, prepend=-1) != 0)) - 1
    return groups[np.searchsorted(a, np.arange(len(a_sizes)))], groups[np.unique(b, return_index=True)[1]]


class Vocabularies:
    """The byte-level vocabulary A and the piece vocabulary B, with the bytes of each token."""

    def __init__(self, ranks: str, model: str):
        import sentencepiece

        self.a = byte_tokens(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        self.a_bytes = [b""] * (max(self.a.ranks.values()) + 1)
        for token, number in self.a.ranks.items():
            self.a_bytes[number] = token
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace(BLANK, " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.sizes = [np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes)]
        # written forms: a token within its side of the group, then one at the end of its side
        names = [[str(k) for k in range(len(tokens))] for tokens in (self.a_bytes, self.b_bytes)]
        self.names = [np.array([k + end for end in ends for k in side], object)
                      for side, ends in zip(names, [(",", "|"), (",", ";")])]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of each text after a space, for A and for B; none where B changes its bytes.

        A has a token for every byte, so it changes none.
        """
        b = self.b.encode(texts, num_threads=1)
        sources = [" " + text for text in texts]
        same = [bool(text) and source.encode() == b"".join(map(self.b_bytes.__getitem__, ids))
                for text, source, ids in zip(texts, sources, b)]
        none = np.zeros(0, np.uint32)
        return ([self.a.id_array(source) if kept else none for source, kept in zip(sources, same)],
                [ids if kept else [] for ids, kept in zip(b, same)])


@lru_cache(maxsize=1)
def vocabularies(ranks: str, model: str) -> Vocabularies:
    return Vocabularies(ranks, model)


def _written(own: Vocabularies, ids: list[np.ndarray], groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all groups as text parts in reading order, and the place of each A token."""
    parts = np.empty(sum(map(len, ids)), object)
    places = []
    for side, (mine, other) in enumerate((groups, groups[::-1])):
        last = np.diff(mine, append=-1) != 0
        place = np.arange(len(mine)) + np.searchsorted(other, mine, side="right" if side else "left")
        parts[place] = own.names[side][ids[side] + last * len(own.sizes[side])]
        places.append(place)
    return parts, places[0]


def align_block(own: Vocabularies, texts: list[str]) -> dict[str, list | np.ndarray]:
    """Tokens, groups and links of each text, and the block's table of linked id pairs.

    ``pairs`` and ``links`` hold, for each text, places in that table and how many links
    the pair has in the text.
    """
    encoded = own.encode(texts)
    counts = [np.array(list(map(len, side))) for side in encoded]
    ids = [np.concatenate(encoded[0]).astype(np.int64),
           np.fromiter(chain.from_iterable(encoded[1]), np.int64, counts[1].sum())]
    docs = [np.repeat(np.arange(len(texts)), n) for n in counts]
    groups = list(shared_groups(*(size[k] for size, k in zip(own.sizes, ids))))
    n_groups = int(groups[0][-1]) + 1 if len(groups[0]) else 0

    # rows of the first matrix: the different ids of every text
    width = len(own.a_bytes)
    own_ids, rows = np.unique(docs[0] * width + ids[0], return_inverse=True)
    row, b, links = product(csr(rows, groups[0], len(own_ids), max(n_groups, 1)),
                            csr(groups[1], ids[1], n_groups, len(own.b_bytes)), len(own.b_bytes))
    doc, a = own_ids[row] // width, own_ids[row] % width
    table, pairs, n_docs = np.unique(a * len(own.b_bytes) + b, return_inverse=True, return_counts=True)

    parts, places = _written(own, ids, groups)
    starts = np.concatenate([[0], np.cumsum(counts[0])])
    bounds = np.append(places, len(parts))[starts]
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    firsts = np.append(groups[0], n_groups)[starts]
    return {
        "n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(firsts),
        "groups": ["".join(parts[i:j])[:-1] for i, j in zip(bounds, bounds[1:])],
        "pairs": [pairs[i:j] for i, j in zip(ends, ends[1:])],
        "links": [links[i:j] for i, j in zip(ends, ends[1:])],
        "table": (table // len(own.b_bytes), table % len(own.b_bytes), n_docs),
    }


def token_links(docs: DataFrame, ranks: str, model: str, id_column: str = "doc_id", text: str = "text",
                digest: bool = False) -> DataFrame:
    """One row per document: ``(<id_column>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.

    A are the tokens of the byte-level vocabulary ``ranks``, B those of the piece
    vocabulary ``model``, both for the text after one space. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2``; with ``digest``, the SHA-256 of that text stands in its place. A link
    is an A and a B token of one group. The count of a pair of ids is the number of
    documents in which it is linked. ``count_sum`` adds it up over the links, and
    ``n_best`` counts links whose B id is linked with the A id in as many documents as any.

    Documents without text, and those whose bytes a vocabulary changes, have no tokens:
    zeros and an empty ``groups``. Repeated and null ids are rows of their own. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    import hashlib

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies(ranks, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [body or "" for body in batch.column("text").to_pylist()]
            for start, stop in chunks(texts, BLOCK_CHARS):
                found, n = align_block(own, texts[start:stop]), stop - start
                groups = found["groups"]
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                # the first row of a block carries its table
                tables = [pa.array([part.astype(np.int32), *[None] * (n - 1)], pa.list_(pa.int32()))
                          for part in found["table"]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * n), batch.column("id").slice(start, n),
                    *(pa.array(found[c].astype(np.int64)) for c in ("n_a", "n_b", "n_groups")), pa.array(groups),
                    *(pa.array([part.astype(np.int32) for part in found[c]], pa.list_(pa.int32()))
                      for c in ("pairs", "links")), *tables], names=names)
                block += 1

    def rate(texts: pa.Table, table: pa.Table) -> pa.Table:
        ratings = np.zeros((3, len(table)), np.int64)
        ratings[:, table.column("place").to_numpy()] = [
            np.ones(len(table), np.int64), table.column("best").to_numpy(), table.column("count").to_numpy()]
        pairs, links = (texts.column(c).combine_chunks() for c in ("pairs", "links"))
        row = np.repeat(np.arange(len(texts)), np.asarray(pairs.value_lengths()))
        sums = np.zeros((3, len(texts)), np.int64)
        for total, rating in zip(sums, ratings):
            np.add.at(total, row, rating[pairs.flatten().to_numpy()] * links.flatten().to_numpy())
        return pa.table([texts.column("id"), *(texts.column(c) for c in ("n_a", "n_b", "n_groups")),
                         *map(pa.array, sums), texts.column("groups")], names=results)

    kind = docs.schema[id_column].dataType.simpleString()
    names = ["block", "id", "n_a", "n_b", "n_groups", "groups", "pairs", "links", "a", "b", "docs"]
    results = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    scratch = Scratch(docs.sparkSession)
    aligned = scratch.save(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        align, f"block long, id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<int>, "
               "links array<int>, a array<int>, b array<int>, docs array<int>"), "aligned")
    pairs = aligned.where("a is not null").select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias(
        "place", "pair")).select("block", "place", "pair.a", "pair.b", "pair.docs")
    # an id has at most as many partners as the other vocabulary has tokens
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("int"))
    rated = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "place", "count", "best")
    return aligned.drop("a", "b", "docs").groupBy("block").cogroup(rated.groupBy("of")).applyInArrow(
        rate, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups string").withColumnRenamed("id", id_column)

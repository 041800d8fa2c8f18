"""Near-duplicate embeddings by product quantisation.

A coarse quantiser files every vector in the inverted list of its nearest centre; what is
left of it is coded by subspace. A vector visits every list that can hold a neighbour
within reach: those whose border with its own list is no farther away than that reach. In a
list, distances come from per-vector lookup tables and the codes. A pair is dropped only if
its distance exceeds the reach by more than the coding error, and the others are compared
by exact cosine, so no link is lost to the quantisers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.llm.batches import written
from gensight.llm.components import components

# Vectors that the quantisers are fitted on, at most.
SAMPLE = 20_000
MOST_LISTS = 4096
SUBSPACES, WORDS = 8, 256
# Members of a list that a task compares with each other at a time.
BLOCK = 2000
_SLACK = 1e-6


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by Lloyd's method, started on evenly spaced rows."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        near = _squared(points, centres).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


@dataclass
class Quantiser:
    """Centres of the lists, and code words for each run of columns."""

    centres: np.ndarray
    columns: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantiser":
        centres = _centres(sample, lists)
        rest = sample - centres[_squared(sample, centres).argmin(axis=1)]
        columns = [c for c in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(c)]
        return cls(centres, columns, [_centres(rest[:, c], WORDS, 5) for c in columns])

    def visits(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, list, resident)``: each vector's own list, and later lists within reach."""
        squared = _squared(vectors, self.centres)
        own = squared.argmin(axis=1)
        apart = np.sqrt(_squared(self.centres, self.centres))
        beyond = (squared - squared.min(axis=1)[:, None]) / 2
        # two vectors within reach meet in the later of their lists
        later = np.arange(len(self.centres)) > own[:, None]
        row, cell = np.nonzero((beyond <= (reach + _SLACK) * apart[own] + _SLACK) & later)
        here = np.arange(len(vectors))
        return (np.concatenate([here, row]), np.concatenate([own, cell]),
                np.concatenate([np.ones(len(own), bool), np.zeros(len(row), bool)]))

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code words of residuals, and how far the coded vectors are from them."""
        codes = np.stack([_squared(rest[:, c], w).argmin(axis=1)
                          for c, w in zip(self.columns, self.words)], axis=1)
        coded = np.hstack([w[codes[:, k]] for k, w in enumerate(self.words)])
        return codes, np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each residual to each coded vector, by table lookup."""
        total = np.zeros((len(rest), len(codes)))
        for k, (c, w) in enumerate(zip(self.columns, self.words)):
            total += _squared(rest[:, c], w)[:, codes[:, k]]
        return np.sqrt(total)


def _pairs(quantiser: Quantiser, cell: int, units: np.ndarray, resident: np.ndarray, own: np.ndarray | None,
           cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a list's members of which one at least is a resident."""
    rest = units - quantiser.centres[cell]
    homes = np.flatnonzero(resident)
    codes, error = quantiser.codes(rest[homes])
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in range(0, len(units), 256):
        rows = np.arange(start, min(start + 256, len(units)))
        open_ = quantiser.distances(rest[rows], codes) <= reach + error + _SLACK
        open_ &= ~resident[rows][:, None] | (rows[:, None] < homes)
        if own is not None:
            open_ &= own[rows][:, None] != own[homes]
        a, b = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        exact = (units[rows[a]] @ units[homes[b]].T >= cosine) & open_[np.ix_(a, b)]
        i, j = np.nonzero(exact)
        left.append(rows[a[i]])
        right.append(homes[b[j]])
    return np.concatenate(left), np.concatenate(right)


def _links(members: DataFrame, quantiser: Quantiser, cosine: float) -> DataFrame:
    """``(id, links, root)``: links found in a block, with one linked vector to stand for them."""
    blocks = members.groupBy("label", "size", "cell").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, ["label", "size", "cell"]).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("label", "size", "cell", "id", "copies", "resident", "unit", "own",
                         F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def meet(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies, own = tile["id"].to_numpy(), tile["copies"].to_numpy(), tile["own"].to_numpy()
        units = np.stack(tile["unit"].to_numpy())
        across = tile["low"].iat[0] != tile["high"].iat[0]
        a, b = _pairs(quantiser, int(tile["cell"].iat[0]), units, tile["resident"].to_numpy(),
                      own if across else None, cosine)
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    kind = members.schema["id"].dataType.simpleString()
    return dealt.groupBy("label", "size", "cell", "low", "high").applyInPandas(
        meet, f"id {kind}, links long, root {kind}")


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 label: str = "label", cosine: float = 0.98) -> DataFrame:
    """``(<id_column>, n_links, component_id)`` for every vector.

    Vectors are linked when their labels are equal and not null, they have equally many
    components, and their cosine, in double precision, is at least ``cosine``. ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id that links reach.
    Null, empty and zero vectors and those with null or non-finite components have no links.
    Ids must be unique; other columns are ignored.
    """
    source = rows.select(F.col(id_column).alias("id"), F.col(label).alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = (length > 0) & (length < float("inf"))
    valid = source.where("label is not null").withColumn("length", length).where(finite)
    # equal vectors are one from here on, found by 96 bits of hash
    twin = F.struct("label", F.xxhash64("vector").alias("x"), F.hash("vector").alias("y"))
    members = written(valid.select("id", twin.alias("twin"), "label", F.size("vector").alias("size"),
                                   F.transform("vector", lambda x: x / F.col("length")).alias("unit")))
    single = written(members.groupBy("twin").agg(
        F.min(F.struct("id", "label", "size", "unit")).alias("first"), F.count("*").alias("copies"))
        .select("twin", "first.*", "copies"))
    n, width = single.agg(F.count("*"), F.max("size")).first()
    alone = source.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"))
    if not n:
        return alone

    def padded(units: pd.Series) -> np.ndarray:
        out = np.zeros((len(units), width))
        for k, unit in enumerate(units):
            out[k, :len(unit)] = unit
        return out

    sample = single.select("id", "unit").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    quantiser = Quantiser.fit(padded(sample["unit"]), int(np.clip(n ** 0.5 / 8, 1, MOST_LISTS)))
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                units = padded(part["unit"])
                row, cell, resident = quantiser.visits(units, reach)
                yield part.iloc[row].assign(cell=cell, resident=resident, unit=list(units[row]))

    kinds = {f.name: f.dataType.simpleString() for f in single.schema}
    visits = single.select("id", "label", "size", "copies", "unit").mapInPandas(
        visit, f"id {kinds['id']}, label {kinds['label']}, size int, copies long, unit array<double>, "
               "cell int, resident boolean")
    found = written(_links(written(visits), quantiser, cosine))
    groups = components(found.select("id", "root"), "id", "root").withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_twin = single.join(totals, "id", "left").join(groups, "id", "left").select(
        "twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = members.select("id", "twin").join(of_twin, "twin").select("id", "n_links", "component_id")
    return source.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))

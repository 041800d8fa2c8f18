"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a multiset of five-word shingles, compared by weighted Jaccard
similarity: the sum of the smaller counts over the sum of the larger ones. Every
shingle owns a Poisson process of points in time, spread over signature slots and
over a weight axis cut into octaves. A document sees the points below each shingle's
count, and its signature keeps the earliest point of every slot, so two signatures
agree in a slot with exactly the documents' similarity as the probability. Points are
only drawn up to the time that fills all slots, which makes the cost of a long
document close to that of reading it.

Bands of the signature propose candidates; their multisets are then compared in full.
First every document of a bucket meets the bucket's first one, which already joins large
groups. Only documents of a bucket that are still in different groups then meet each
other, in blocks, and are compared in full where their signatures leave it open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.llm.batches import ROW, chunks, code_points, mix, numbered, written
from gensight.llm.components import components

WORDS = 5
SIMILAR = 0.8
# 25 bands of 5 slots miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
# Documents of one bucket that a task compares with each other at a time.
BLOCK = 1000
# Equal slots from which two signatures may belong to similar documents. At a similarity of
# 0.8, 100 of the 125 are equal on average, and fewer than 85 once in 4,000 times.
OPEN_SLOTS = 85
_UNIT = 2.0 ** -36
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and words per text."""
    counts = np.array([len(t.split()) for t in texts], dtype=np.int64)
    points = code_points(" ".join(" ".join(t.lower().split()) for t in texts if t.split()) + " ")
    blank = points == 32
    ends = np.flatnonzero(blank)
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    heads = np.concatenate([[0], ends[:-1] + 1])
    place = (np.arange(len(points)) - np.repeat(heads, np.diff(heads, append=len(points)))).astype(np.uint64)
    with np.errstate(over="ignore"):
        lettered = mix(points.astype(np.uint64) + place * _STEP)
        lettered[blank] = 0
        return mix(np.add.reduceat(lettered, heads)), counts


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, shingle hash, count)`` of all distinct shingles, by text.

    A text of one to four words is one shingle; one without words has none.
    """
    words, counts = _word_hashes(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    with np.errstate(over="ignore"):
        hashed = words.copy()
        for k in range(1, WORDS):
            ahead = np.zeros_like(words)
            ahead[:-k] = words[k:]
            ahead[left <= k] = 0
            hashed = hashed * _STEP + ahead
    first = np.arange(len(words)) == np.repeat(np.cumsum(counts) - counts, counts)
    full = (left >= WORDS) | first
    text_of, hashed = text_of[full], mix(hashed[full])
    order = np.lexsort((hashed, text_of))
    text_of, hashed = text_of[order], hashed[order]
    new = np.concatenate([[True], (text_of[1:] != text_of[:-1]) | (hashed[1:] != hashed[:-1])])
    return text_of[new], hashed[new], np.diff(np.flatnonzero(new), append=len(new))


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(text_of: np.ndarray, hashed: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """Time of the earliest point in every slot, one row per text (infinite without shingles)."""
    times = np.full((n_texts, SLOTS), np.inf)
    total = np.bincount(text_of, weights=count, minlength=n_texts)
    # a process for the weights 0-1, 1-2, 2-4, 4-8 ... each with its own points
    octaves = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(count)), octaves)
    octave = np.arange(len(row)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    low = np.where(octave == 0, 0, 2.0 ** (octave - 1))
    rate = np.where(octave == 0, 1, low)
    with np.errstate(over="ignore"):
        seed = mix(hashed[row] + octave.astype(np.uint64) * _STEP)
    owner, top = text_of[row], count[row]
    until = SLOTS * (np.log(SLOTS) + 3) / np.maximum(total, 1)
    todo = np.arange(len(row))
    while len(todo):
        _draw(times, owner[todo], seed[todo], rate[todo], low[todo], top[todo], until[owner[todo]])
        # a text with an empty slot left draws again, for twice the time
        short = np.isinf(times).any(axis=1)
        until = until * 2
        todo = todo[short[owner[todo]]]
    return times


def _draw(times: np.ndarray, owner: np.ndarray, seed: np.ndarray, rate: np.ndarray, low: np.ndarray,
          top: np.ndarray, until: np.ndarray) -> None:
    """Lower ``times`` by all points of the given processes up to ``until``."""
    now, drawn = np.zeros(len(seed)), np.zeros(len(seed), dtype=np.uint64)
    flat = times.reshape(-1)
    while len(seed):
        # draw as many points at once as the busiest of these processes needs on average
        n = int(np.clip(np.median((until - now) * rate), 1, 64))
        with np.errstate(over="ignore"):
            keys = seed[:, None] + (drawn[:, None] + np.arange(1, n + 1, dtype=np.uint64)) * _STEP
        # gaps are whole multiples of a small unit and rates powers of two: sums are exact, so a
        # point's time does not depend on how many are drawn at once
        gaps = np.rint(-np.log(_uniform(keys)) / _UNIT) * _UNIT
        at = now[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
        where, which = np.nonzero(at <= until[:, None])
        spread = mix(keys[where, which] ^ np.uint64(0x5851F42D4C957F2D))
        weight = low[where] + rate[where] * ((spread >> np.uint64(32)).astype(np.float64) * 2.0 ** -32)
        seen = weight < top[where]
        slot = ((spread & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(flat, (owner[where] * SLOTS + slot)[seen], at[where, which][seen])
        alive = at[:, -1] <= until
        now, drawn = at[alive, -1], drawn[alive] + np.uint64(n)
        owner, seed, rate, low, top, until = (v[alive] for v in (owner, seed, rate, low, top, until))


def _bands(times: np.ndarray) -> np.ndarray:
    """One hash per band and text."""
    bits = mix(times.view(np.uint64)).reshape(len(times), BANDS, ROWS)
    with np.errstate(over="ignore"):
        out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2]).copy()
        for k in range(ROWS):
            out = mix(out * _STEP + bits[:, :, k])
    return out.view(np.int64)


def _sketch(docs: DataFrame) -> DataFrame:
    """``(id, bag, bands, slots)``: a hash of the whole multiset, band hashes, 16 bits a slot."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in chunks(texts):
                text_of, hashed, count = shingles(texts[a:b])
                times = signatures(text_of, hashed, count, b - a)
                bag = np.zeros((b - a, 2), dtype=np.uint64)
                with np.errstate(over="ignore"):
                    for k in range(2):
                        np.add.at(bag[:, k], text_of, mix(hashed + np.uint64(k + 1) * _STEP)
                                  * count.astype(np.uint64))
                full = np.isfinite(times[:, 0])
                bands = _bands(times)
                yield pd.DataFrame({
                    "id": batch["id"].to_numpy()[a:b],
                    "bag": [row.tobytes() if f else None for row, f in zip(bag, full)],
                    "bands": [row if f else None for row, f in zip(bands, full)],
                    "slots": [row.tobytes() for row in (mix(times.view(np.uint64)) >> np.uint64(48))
                              .astype(np.uint16)]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sketch, f"id {kind}, bag binary, bands array<long>, slots binary")


def _elements(texts: DataFrame) -> DataFrame:
    """``(id, elements)``: the multiset as a sorted set, with a 32-bit hash per occurrence."""
    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = batch["text"].fillna("").tolist()
            for a, b in chunks(bodies):
                text_of, hashed, count = shingles(bodies[a:b])
                row = np.repeat(np.arange(len(count)), count)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                with np.errstate(over="ignore"):
                    single = (mix(hashed[row] + nth.astype(np.uint64) * _STEP) >> np.uint64(32))
                owner = text_of[row]
                single = single[np.lexsort((single, owner))].astype(np.uint32)
                ends = np.cumsum(np.bincount(owner, minlength=b - a))
                yield pd.DataFrame({"id": batch["id"].to_numpy()[a:b],
                                    "elements": [v.tobytes() for v in np.split(single, ends[:-1])]})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(elements, f"id {kind}, elements binary")


def _similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the sorted sets ``others`` are similar enough to ``one``."""
    sizes = np.array([len(o) for o in others])
    flat = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
    return common >= SIMILAR * (len(one) + sizes - common)


def _similar_pairs(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` whose documents are similar."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [[np.frombuffer(e, dtype=np.uint32) for e in batch[c]] for c in ("one", "other")]
            yield batch.loc[[bool(_similar(a, [b])[0]) for a, b in zip(*sets)], ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("one")), "a")
            .join(elements.select(F.col("id").alias("b"), F.col("elements").alias("other")), "b")
            .select("a", "b", "one", "other").mapInPandas(compare, f"a {kind}, b {kind}"))


def _links_across(rows: DataFrame) -> DataFrame:
    """Links between similar documents of one bucket that are still in different groups.

    ``rows`` is ``(key, band, id, group, slots, elements)``. Buckets are cut into blocks, and
    each pair of blocks is a task's work, so no task holds a bucket of any size. Of links that
    join the same groups in a task, one is returned.
    """
    blocks = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "key").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", "band", "id", "group", "slots", "elements", "own",
                         F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def meet(tile: pd.DataFrame) -> pd.DataFrame:
        ids, own = tile["id"].to_numpy(), tile["own"].to_numpy()
        names, group, sizes = np.unique(tile["group"], return_inverse=True, return_counts=True)
        slots = np.frombuffer(b"".join(tile["slots"]), dtype=np.uint16).reshape(len(tile), SLOTS)
        elements = [np.frombuffer(e, dtype=np.uint32) for e in tile["elements"]]
        across, band = tile["low"].iat[0] != tile["high"].iat[0], tile["band"].iat[0]
        links = []
        # of two documents in different groups, one is outside the largest group
        for k in np.flatnonzero(group != sizes.argmax()):
            others = np.flatnonzero((group != group[k]) & (own != own[k] if across else True))
            same = slots[others] == slots[k]
            close = same.sum(axis=1) >= OPEN_SLOTS
            # the first band that both share is the one that compares them
            first = same[close].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
            others = others[close][first]
            if len(others):
                for other in others[_similar(elements[k], [elements[o] for o in others])]:
                    if group[other] != group[k]:
                        links.append((ids[k], ids[other]))
                        group[group == group[other]] = group[k]
        return pd.DataFrame(links, columns=["a", "b"])

    kind = rows.schema["id"].dataType.simpleString()
    return dealt.groupBy("key", "low", "high").applyInPandas(meet, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(<id_column>, keep_id, group_size)``.

    Documents of similarity 0.8 or more are linked; a group is all that links reach, and
    ``keep_id`` its smallest id, null being the largest. Words are lower-cased and split at
    white space. Null texts and texts without words are in no group but their own. Rows that
    repeat an id count as documents of their own; other columns are ignored.
    """
    return groups(numbered(docs.select(id_column, text)), id_column, text).select(
        id_column, "keep_id", "group_size")


def groups(rows: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``near_copies`` of numbered rows, with their ``ROW`` and whether the row is the ``kept`` one."""
    texts = rows.select(F.col(ROW).alias("id"), F.col(text).alias("text"))
    sketches = written(_sketch(texts))
    # documents with the same multiset are one from here on
    bags = written(sketches.where("bag is not null").groupBy("bag").agg(
        F.min(F.struct("id", "bands", "slots")).alias("first")).select("bag", "first.*"))
    keyed = written(bags.select("id", F.posexplode("bands").alias("band", "key")))
    leaders = keyed.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    keyed = written(keyed.join(leaders.select("key", "a"), "key"))
    first = keyed.where("id > a").select("a", F.col("id").alias("b")).distinct()
    # texts are only sent for documents that share a bucket, and only once
    elements = written(_elements(texts.join(keyed.select("id").distinct(), "id", "left_semi")))
    links = written(_similar_pairs(first, elements))
    joined = written(components(links)).withColumnsRenamed({"node": "id", "component": "group"})

    grouped = keyed.join(joined, "id", "left").select(
        "key", "band", "id", F.coalesce("group", "id").alias("group"))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("key"))
    left = grouped.join(mixed, "key").join(bags.select("id", "slots"), "id").join(elements, "id")
    final = components(links.union(_links_across(left))).withColumnsRenamed({"node": "id", "component": "keep_id"})

    of_bag = written(bags.join(final, "id", "left").select("bag", F.coalesce("keep_id", "id").alias("group")))
    named = rows.select(F.col(ROW).alias("id"), F.col(id_column).alias("name"))
    members = written(sketches.select("id", "bag").join(of_bag, "bag", "left").select(
        "id", F.coalesce("group", "id").alias("group")).join(named, "id"))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.isnull("name").alias("nameless"), "name", "id")).alias("best"))
    return members.join(sizes, "group").select(
        F.col("id").alias(ROW), F.col("name").alias(id_column), F.col("best.name").alias("keep_id"),
        "group_size", (F.col("best.id") == F.col("id")).alias("kept"))

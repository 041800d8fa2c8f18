"""SentencePiece encoding that knows where in the original text each piece lies.

The model's compiled character map is applied by longest prefix, noting for every
byte of the normalised text the byte of the original that it comes from. Pieces cover
the normalised text without gaps, so their lengths lead to their original spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gensight.llm.batches import chunks, code_points

# Characters of text that are encoded at once.
SLICE_CHARS = 200_000
BLANK = "▁"


def character_map(compiled: bytes) -> dict[str, str]:
    """Source and target strings of a compiled map (a double-array trie, then the targets)."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], dtype="<u4").astype(np.int64)
    targets = compiled[4 + size:]
    found: dict[str, str] = {}
    todo = [(0, b"")]
    labels = np.arange(1, 256)
    while todo:
        at, source = todo.pop()
        unit = int(units[at])
        base = at ^ ((unit >> 10) << ((unit & 512) >> 6))
        if unit & 256:
            start = int(units[base]) & 0x7FFFFFFF
            found[source.decode()] = targets[start:targets.index(0, start)].decode()
        children = base ^ labels
        fits = children < len(units)
        hits = labels[fits][(units[children[fits]] & 0x800000FF) == labels[fits]]
        todo += [(int(base ^ c), source + bytes([c])) for c in hits]
    return found


class Normalizer:
    """The model's normalisation, with the source of every normalised byte."""

    def __init__(self, spec):
        self.targets = character_map(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        by_first: dict[str, set[int]] = {}
        for source in self.targets:
            by_first.setdefault(source[0], set()).add(len(source))
        self.lengths = {c: sorted(n, reverse=True) for c, n in by_first.items()}
        self.start = re.compile(f"[{re.escape(''.join(by_first))}]") if by_first else None

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        """Text after the character map, and the source byte of each of its characters."""
        points = code_points(text)
        sources = np.concatenate([[0], np.cumsum(
            1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))]).astype(np.int64)
        if not self.start:
            return text, sources
        out, places, at = [], [], 0
        while match := self.start.search(text, at):
            here = match.start()
            source = next((text[here:here + n] for n in self.lengths[text[here]]
                           if text[here:here + n] in self.targets), text[here])
            target = self.targets.get(source, source)
            out += [text[at:here], target]
            places += [sources[at:here], np.full(len(target), sources[here])]
            at = here + len(source)
        return "".join([*out, text[at:]]), np.concatenate([*places, sources[at:]])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text with blanks marked, and the source byte of each byte and of the end."""
        text, sources = self._mapped(text)
        if self.squeeze:
            blank = np.append(code_points(text) == 32, True)
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            keep[-1] = True
            body = text.rstrip(" ")
            keep[len(body):-1] = False
            if len(body) < len(text):
                sources = sources.copy()
                sources[-1] = sources[len(body)]
            text = code_points(text)[keep[:-1]].tobytes().decode("utf-32-le")
            sources = sources[keep]
        if not text:
            return "", sources[-1:]
        if self.prefix:
            text, sources = " " + text, np.concatenate([sources[:1], sources])
        points = code_points(text)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF) + 2 * (points == 32)
        return text.replace(" ", BLANK), np.concatenate([np.repeat(sources[:-1], widths), sources[-1:]])


class Pieces:
    """Encodes texts with one model, adding an end id.

    The text is normalised here, so that its source is known. The library then only cuts
    it into pieces: it gets the same model without any normalisation of its own.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        self.normalize = Normalizer(model.normalizer_spec)
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in model.pieces])

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray]]:
        """Ids of each text, and the bytes of the text where its pieces begin.

        Piece ``k`` lies between entries ``k`` and ``k + 1``; the last id is the end id.
        """
        normal = [self.normalize(text) for text in texts]
        found = []
        for (text, sources), ids in zip(normal, self.cutter.encode([text for text, _ in normal], num_threads=1)):
            sizes, unknown = self.sizes[ids], self.library.unk_id()
            if unknown in ids:
                pieces = self.cutter.encode(text, return_type="proto").pieces
                sizes = np.array([len(p.surface.encode()) if p.id == unknown else self.sizes[p.id] for p in pieces])
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            found.append(([*ids, self.library.eos_id()], np.append(sources[ends], sources[-1])))
        return found


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _lists(arrays: list) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _by_slices(batches: Iterator[pa.Array], work: Callable[[list[str]], list[pa.Array]],
               names: list[str]) -> Iterator[pa.Array]:
    """``work`` over a few texts at a time, so a worker never holds the ids of a whole batch."""
    for batch in batches:
        texts = [text or "" for text in batch.to_pylist()]
        parts = [work(texts[a:b]) for a, b in chunks(texts, SLICE_CHARS)] or [work([])]
        yield pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*parts)], names)


def encoder(model: str) -> Callable[[Column], Column]:
    """A column function: text -> ``(ids, bounds)``.

    ``ids`` ends with the end id. Piece ``k`` comes from the bytes ``bounds[k]`` up to
    ``bounds[k + 1]`` of the UTF-8 text; pieces that stand for nothing in it, such as
    the end, have empty spans. Null counts as an empty text.
    """
    def work(texts: list[str]) -> list[pa.Array]:
        found = pieces(model).encode(texts)
        return [_lists([ids for ids, _ in found]), _lists([bounds for _, bounds in found])]

    @F.arrow_udf("ids array<int>, bounds array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _by_slices(batches, work, ["ids", "bounds"])

    return encode


def fingerprinter(model: str) -> Callable[[Column], Column]:
    """A column function: text -> ``(n_tokens, ids_sha256, decoded_sha256, widths)``.

    For comparing encodings without keeping them: digests of the ids, joined by blanks, and
    of the text that they decode to. ``widths`` holds the bytes of the text that each piece
    stands for; added up, they are the ``bounds`` of ``encoder``. Null counts as an empty text.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def work(texts: list[str]) -> list[pa.Array]:
        own = pieces(model)
        found = own.encode(texts)
        ids = [ids for ids, _ in found]
        decoded = own.library.decode(ids, num_threads=1) if ids else []
        return [pa.array(list(map(len, ids)), pa.int64()),
                pa.array([digest(" ".join(map(str, row))) for row in ids], pa.string()),
                pa.array(list(map(digest, decoded)), pa.string()), _lists([np.diff(bounds) for _, bounds in found])]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, widths array<int>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _by_slices(batches, work, ["n_tokens", "ids_sha256", "decoded_sha256", "widths"])

    return fingerprint


def decoder(model: str) -> Callable[[Column], Column]:
    """A column function: ids -> text, as the library decodes them; null gives null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = pieces(model).library
        for batch in batches:
            yield pa.array([own.decode(ids.as_py()) if ids.is_valid else None for ids in batch], pa.string())

    return decode

"""Sentence pieces that remember which bytes of the original text they stand for.

A sentence-piece model first rewrites a text: the longest entry of its compiled
character map that fits at each place is replaced, spaces become a visible mark.
Every byte written notes the place in the original text that it came from, so
each piece can be projected back to the original bytes, however far the
rewriting moved or merged them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lorekeep.llm.word_bpe import WordTable

ROWS_AT_ONCE = 500
MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MARK_BYTES = MARK.encode()


class CharacterMap:
    """A model's compiled character map: a double-array trie over UTF-8 bytes, then the replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self._cells = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else [0]
        self._texts = compiled[4 + size:]
        self.first = self._first_characters() if size else None

    def _children(self, cell: int) -> int:
        value = self._cells[cell]
        return cell ^ (value >> 10 << (8 if value & 0x200 else 0))

    def _next(self, base: int, byte: int) -> int | None:
        """The cell that ``byte`` leads to from the children at ``base``."""
        cell = base ^ byte
        return cell if cell < len(self._cells) and self._cells[cell] & 0x800000FF == byte else None

    def _first_characters(self) -> re.Pattern:
        """Matches every character with which an entry begins."""
        found, open_ends = [], [(self._children(0), b"")]
        while open_ends:
            base, begun = open_ends.pop()
            for byte in range(0x80, 0xC0) if begun else chain(range(0x80), range(0xC2, 0xF5)):
                cell = self._next(base, byte)
                if cell is None:
                    continue
                grown = begun + bytes([byte])
                try:
                    found.append(grown.decode())
                except UnicodeDecodeError:  # a character's first bytes
                    open_ends.append((self._children(cell), grown))
        return re.compile("[" + re.escape("".join(found)) + "]")

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that fits at ``at``, and its replacement."""
        best, base, end = None, self._children(0), at
        while end < len(data) and (cell := self._next(base, data[end])) is not None:
            base, end = self._children(cell), end + 1
            if self._cells[cell] & 0x100:
                best = end, self._cells[base] & 0x7FFFFFFF
        if best is None:
            return None
        return best[0] - at, self._texts[best[1]:self._texts.index(b"\0", best[1])]


class _Library:
    """The sentencepiece library behind the interface by which a word table asks for new words."""

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)

    def encode_batch_fast(self, words: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        return [SimpleNamespace(ids=ids) for ids in self._library.encode(words, num_threads=1)]


class PieceEncoder:
    """Encodes texts as the model does, and tells where each piece comes from.

    No piece reaches across the start of a word, so the distinct words met so
    far are kept in a table and joined back by their places.
    """

    def __init__(self, model: bytes, limit: int = 300_000) -> None:
        proto = ModelProto.FromString(model)
        kinds, spec = ModelProto.SentencePiece, proto.normalizer_spec
        if not (proto.trainer_spec.byte_fallback and spec.escape_whitespaces) or proto.trainer_spec.treat_whitespace_as_suffix \
                or any(piece.type == kinds.USER_DEFINED for piece in proto.pieces):
            raise ValueError("the model must fall back to bytes, mark spaces before words and define no symbols of its own")
        self._prefix, self._squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self._map = CharacterMap(spec.precompiled_charsmap)
        # A mark counts as the one space that it stands for here.
        self._lengths = np.array([{kinds.BYTE: 1, kinds.CONTROL: 0}.get(p.type, len(p.piece.replace(MARK, " ").encode()))
                                  for p in proto.pieces])
        crossing = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        self._words = re.compile(b"(?s).+" if crossing else b" +[^ ]*|[^ ]+")
        # Texts reach the library already rewritten but for the marks.
        spec.name, spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", b"", False, False
        self._table = WordTable(_Library(proto.SerializeToString()), limit)
        self._end = SentencePieceProcessor(model_proto=model).eos_id()

    def rewrite(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, a space for every mark; the original offset of each of its bytes, and of its end."""
        data = text.encode()
        raw, source, end = np.frombuffer(data, np.uint8), np.arange(len(data)), len(data)
        if not text.isascii():  # a character's bytes all point to its first one
            source = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, source, 0))
        if self._map.first is not None:
            raw, source = self._replace(text, data, raw, source)
        if self._squeeze:
            space = raw == 0x20
            keep = ~(space & np.concatenate([[True], space])[:-1])
            raw, source = raw[keep], source[keep]
        if MARK in text:
            mark = np.flatnonzero((raw[:-2] == MARK_BYTES[0]) & (raw[1:-1] == MARK_BYTES[1]) & (raw[2:] == MARK_BYTES[2]))
            raw = raw.copy()
            raw[mark] = 0x20
            raw, source = np.delete(raw, [mark + 1, mark + 2]), np.delete(source, [mark + 1, mark + 2])
        if len(raw) and self._prefix:
            raw, source = np.insert(raw, 0, 0x20), np.insert(source, 0, source[0])
        data = raw.tobytes()
        if self._squeeze and data.endswith(b" "):
            data = data.rstrip(b" ")
            source, end = source[:len(data)], source[len(data)]
        return data, np.append(source, end)

    def _replace(self, text: str, data: bytes, raw: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        written, places, done, place, seen = [], [], 0, 0, 0
        for match in self._map.first.finditer(text):
            place, seen = place + len(text[seen:match.start()].encode()), match.start()
            if place < done or (found := self._map.longest(data, place)) is None:
                continue
            length, new = found
            written += [raw[done:place], np.frombuffer(new, np.uint8)]
            places += [source[done:place], np.full(len(new), place)]
            done = place + length
        return np.concatenate([*written, raw[done:]]), np.concatenate([*places, source[done:]])

    def encode(self, texts: list[str], add_end: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the original bytes from which to before which each reaches, and where each text ends."""
        rewritten = [self.rewrite(text) for text in texts]
        ids, text_ends = self._table.encode([self._words.findall(data) for data, _ in rewritten])
        lengths = self._lengths[ids]
        # Each text's offsets are one more than its bytes, which moves those of later texts on.
        ends = np.cumsum(lengths) + np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
        source = np.concatenate([np.zeros(0, np.int64), *[offsets for _, offsets in rewritten]])
        starts, ends = source[ends - lengths], source[ends]
        if add_end:
            sizes = [len(text.encode()) for text in texts]
            ids, starts, ends = np.insert(ids, text_ends, self._end), np.insert(starts, text_ends, sizes), np.insert(ends, text_ends, sizes)
            text_ends = text_ends + np.arange(1, len(texts) + 1)
        return ids, starts, ends, text_ends


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", add_end: bool = True) -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends``: every piece of the whole text and its original bytes.

    The ids equal those of the sentencepiece library without sampling, with the
    model's end id at the end if ``add_end``.  Piece ``i`` stands for the bytes
    ``starts[i]`` up to before ``ends[i]`` of the text in UTF-8.  Where one
    character takes several byte pieces, the last one carries the character and
    those before it are empty.  A null text is an empty one, of which only the
    end id is left.  Repeated rows are encoded alike; columns with the names of
    the new ones are replaced.
    """
    model, added = _model(model_file), ["ids", "starts", "ends"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                ids, starts, ends, text_ends = encoder.encode([value.as_py() or "" for value in batch.column(at)], add_end)
                offsets = pa.array(np.concatenate([[0], text_ends]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, *added])

    kept = docs.drop(*added)
    at = kept.columns.index(text)
    return kept.mapInArrow(encode, kept.select("*", *[F.lit(None).cast("array<int>").alias(name) for name in added]).schema)


def decode_pieces(tokens: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the library decodes the ids to.

    Null and empty lists give an empty text; a column ``decoded`` is replaced.
    """
    model = _model(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                texts = library.decode([value or [] for value in batch.column(at).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    kept = tokens.drop("decoded")
    at = kept.columns.index(ids)
    return kept.mapInArrow(decode, kept.select("*", F.lit("").alias("decoded")).schema)

"""Byte-pair encoding through tables of distinct words, and decoding by id.

White space never becomes part of a token, so a text's ids are those of its
words in a row.  Each task keeps a table of the distinct words it has met:
a word is encoded when it first occurs, and ids are joined back to the texts
by the words' places.  Decoding looks up each id's piece in the vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ROWS_AT_ONCE = 200
WORDS_AT_ONCE = 2000


class WordTable:
    """Distinct words and their ids as one flat array; starts anew beyond ``limit`` words."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 150_000) -> None:
        self._tokenizer, self._limit = tokenizer, limit
        self._clear()

    def _clear(self) -> None:
        self._number: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        if len(self._number) > self._limit:
            self._clear()
        fresh = list(dict.fromkeys(w for words in texts for w in words if w not in self._number))
        self._number.update(zip(fresh, range(len(self._number), len(self._number) + len(fresh)), strict=True))
        new_ids, new_lengths = [self._ids], []
        for first in range(0, len(fresh), WORDS_AT_ONCE):  # the library's result for a word is far larger than its ids
            some = [w.decode() for w in fresh[first:first + WORDS_AT_ONCE]]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            new_ids.append(np.fromiter((i for ids in encoded for i in ids), np.int32))
            new_lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        if fresh:
            self._ids = np.concatenate(new_ids)
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(new_lengths))])
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        places = np.fromiter((self._number[w] for words in texts for w in words), np.int64, int(counts.sum()))
        starts, lengths = self._ends[places], self._ends[places + 1] - self._ends[places]
        until = np.cumsum(lengths)
        take = np.arange(int(until[-1]) if len(until) else 0) + np.repeat(starts - (until - lengths), lengths)
        text_ends = np.concatenate([[0], until])[np.cumsum(counts)]
        return self._ids[take], text_ends


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of the whole text, to every row.

    Equals encoding the text in one go with the tokenizer of
    ``tokenizer_file``, without added special tokens, truncation or padding.
    The vocabulary must drop white space.  A null or empty text has no ids; a
    column ``ids`` is replaced.
    """
    vocabulary = Tokenizer.from_file(tokenizer_file).to_str()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        table = WordTable(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                ids, ends = table.encode([(value.as_py() or "").encode().split() for value in batch.column(at)])
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    kept = docs.drop("ids")
    at = kept.columns.index(text)
    return kept.mapInArrow(encode, kept.select("*", F.lit(None).cast("array<int>").alias("ids")).schema)


def decode_ids(tokens: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the pieces of all ids, special ones included, joined by spaces.

    This is how a vocabulary without a decoder writes its tokens.  Null and
    empty lists give an empty text; an id outside the vocabulary adds nothing.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array(pieces, dtype=object)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                texts = []
                for value in batch.column(at):
                    numbers = np.asarray(value.values if value.is_valid else [], np.int64)
                    numbers = numbers[(numbers >= 0) & (numbers < len(known))]
                    texts.append(" ".join(known[numbers]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    kept = tokens.drop("decoded")
    at = kept.columns.index(ids)
    return kept.mapInArrow(decode, kept.select("*", F.lit("").alias("decoded")).schema)

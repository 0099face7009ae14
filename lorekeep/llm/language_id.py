"""Language identification by compression.

A compressor that starts with a piece of one language in its window needs
fewer bytes for texts of that language.  Every text is compressed once per
language, in blocks, each with that language's sample as a raw dictionary;
the smallest total names the language.  Where the runner-up is nearly as
small the text is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")  # also finds numbers such as a half or a superscript two


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     rows_per_language: int = 160, chars_per_row: int = 600) -> dict[str, bytes]:
    """Collect a bounded sample of each language's labelled rows.

    Takes the ``rows_per_language`` rows with the smallest hash of ``key`` and
    ``chars_per_row`` characters from each, so the sample neither depends on
    the order of rows nor grows with the table.  Rows without text or language
    are passed over; an empty table gives no sample.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    by_hash = Window.partitionBy("lang").orderBy("rank_hash", "key")
    chosen = (usable.select(F.col(lang).alias("lang"), F.col(key).alias("key"),
                            F.xxhash64(F.col(key)).alias("rank_hash"),
                            F.substring(F.col(text), 1, chars_per_row).alias("piece"))
              .withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= rows_per_language))
    pieces: dict[str, list[tuple[int, str]]] = {}
    for row in chosen.select("lang", "rank", "piece").collect():
        pieces.setdefault(row.lang, []).append((row["rank"], row.piece))
    return {name: "\n".join(piece for _, piece in sorted(rows)).lower().encode()
            for name, rows in sorted(pieces.items())}


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer(text))


class _Compressors:
    """One compressor per language.

    Lazy matching from three bytes on finds the short syllables that tell
    languages apart.  Texts under ``_LEAST`` bytes are repeated up to it, since
    the format stores tiny inputs as they are.
    """

    _LEAST = 128

    def __init__(self, samples: dict[str, bytes], level: int, block_bytes: int) -> None:
        self.names = list(samples)
        self.block_bytes = block_bytes
        self.each = []
        for sample in samples.values():
            raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                level, source_size=block_bytes, dict_size=len(sample), min_match=3,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=False)
            raw.precompute_compress(compression_params=how)
            self.each.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=how))

    def sizes(self, text: str) -> list[int]:
        data = text.lower().encode()
        data *= -(-self._LEAST // len(data)) if len(data) < self._LEAST else 1
        step = self.block_bytes
        blocks = [data[i:i + step] for i in range(0, len(data), step)]
        return [sum(len(c.compress(block)) for block in blocks) for c in self.each]


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text: str = "text", min_margin: float = 0.005,
                       level: int = 3, block_bytes: int = 4096) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``docs``.

    ``score`` is the share by which the best language's size lies below the
    runner-up's (0 to 1), and ``accepted`` asks for at least ``min_margin``.
    A null text and one without a letter are ``und`` with score 0, not
    accepted; so is every text when ``samples`` is empty.  A tie goes to the
    language that sorts first and is not accepted.  With one language there is
    no runner-up, and the score is 1.  Result columns replace columns of the
    same names.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _Compressors(samples, level, block_bytes)
        for batch in batches:
            names, scores = [], []
            for value in batch.column(at):
                value = value.as_py()
                if not samples or not value or not has_letter(value):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                ranked = sorted(zip(compressors.sizes(value), compressors.names, strict=True))
                names.append(ranked[0][1])
                scores.append(1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0)
            known = pa.array([n != UNDETERMINED and s >= min_margin for n, s in zip(names, scores, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), known],
                names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    kept = docs.drop("lang_pred", "score", "accepted")
    at = kept.columns.index(text)
    schema = kept.select("*", F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score"),
                         F.lit(None).cast("boolean").alias("accepted")).schema
    return kept.mapInArrow(classify, schema)


def held_out(key: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for the rows kept out of fitting: one fold by the CRC-32 of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold

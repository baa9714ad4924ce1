"""Quality rules from tokenizer fertility.

Text that a public vocabulary knows splits into few, long and varied pieces. Markup, shouting,
word lists and broken encodings split into many short ones, fall back to single bytes or repeat
the same few pieces. Three measures per document say so: code points per token, the share of
byte-fallback tokens, and the entropy of the tokens. What is normal differs by language, so each
language's bands come from its own documents' quartiles.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table, written
from marquee.llm.words import Block, mix, windows, word_blocks

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BLOCK_BYTES = 4 << 20

# A measure is out of band when it is further from its group's median than QUARTILE_RANGES
# times the group's quartile range, and than the least width below. Where junk lies on one side
# only, the range is twice the distance to the quartile on the other, so junk doesn't widen it.
QUARTILE_RANGES = 3.0
LEAST_CHARS_BAND = 4.0      # code points per token, times the square root of the words
LEAST_ENTROPY_BAND = 0.4    # bits
LEAST_FALLBACK_BAND = 0.05  # share of tokens

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_fallback"]


def _per_text(block: Block, flags: np.ndarray) -> np.ndarray:
    """How many of the block's bytes are flagged, by text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])


def _of_text(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + owners.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def duplicate_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, by text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)],
                      block.offsets[np.searchsorted(block.offsets, starts, "right")])
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(block.offsets, starts, "right") - 1
    _, once = np.unique(_of_text(block.hash_spans(starts, ends), owners), return_index=True)
    return np.bincount(owners, minlength=block.texts) - np.bincount(owners[once], minlength=block.texts)


def repeated_words(block: Block, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside runs of `width` words that their text holds at least twice, by text."""
    rolled, at = windows(block, width)
    if not len(at):
        return np.zeros(block.texts, np.int64)
    keys = _of_text(rolled, block.owners()[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]]
    edges = np.zeros(len(block.hashes) + 1, np.int64)
    edges[twice] += 1
    edges[twice + width] -= 1
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[block.first])


class Vocabulary:
    """A SentencePiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self._is_byte = np.array([self._model.is_byte(i) for i in range(self._model.get_piece_size())])

    def measure(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, byte-fallback tokens and token entropy in bits, by text.

        Pieces never cross white space, so each distinct word is encoded once.
        """
        _, sample, word = np.unique(block.hashes, return_index=True, return_inverse=True)
        data = block.data.tobytes()
        pieces = self._model.encode([data[a:b].decode("utf-8", "replace") for a, b in
                                     zip(block.starts[sample].tolist(), block.ends[sample].tolist())],
                                    num_threads=1)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter(chain.from_iterable(pieces), np.int32, int(lengths.sum()))
        begins = np.cumsum(lengths) - lengths
        tokens, fallback = np.zeros(block.texts, np.int64), np.zeros(block.texts, np.int64)
        entropy = np.zeros(block.texts)
        for k in range(block.texts):
            own = word[block.first[k]:block.first[k + 1]]
            size = lengths[own]
            total = int(size.sum())
            if not total:
                continue
            steps = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
            counts = np.bincount(ids[np.repeat(begins[own], size) + steps])
            fallback[k] = counts[self._is_byte[:len(counts)]].sum()
            counts = counts[counts > 0]
            tokens[k] = total
            entropy[k] = np.log2(total) - (counts * np.log2(counts)).sum() / total
        return tokens, fallback, entropy


def text_measures(docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The id, the language and the measures of each document; a NULL text measures as empty."""
    kinds = {f.name: f.dataType for f in docs.schema}
    schema = T.StructType([T.StructField("id", kinds[id_col]), T.StructField("lang", kinds[lang_col]),
                           *(T.StructField(m, T.LongType()) for m in MEASURES),
                           T.StructField("entropy", T.DoubleType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(vocabulary_path)
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in batches:
            for block in word_blocks(batch.column(2), block_bytes=BLOCK_BYTES):
                points = (block.data & 0xC0) != 0x80
                edges = np.zeros(len(block.data) + 1, np.int8)
                edges[block.starts] += 1
                edges[block.ends] -= 1
                in_word = np.cumsum(edges[:-1], dtype=np.int8) > 0
                tokens, fallback, entropy = vocabulary.measure(block)
                columns = [block.counts(), _per_text(block, points & in_word), _per_text(block, symbol[block.data]),
                           duplicate_lines(block), repeated_words(block), tokens, fallback, entropy]
                own = batch.slice(block.row, block.texts)
                yield pa.record_batch([own.column(0), own.column(1), *map(pa.array, columns)], names=schema.names)

    return (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col))
            .mapInArrow(measure, schema))


def quality_rules(docs: DataFrame, vocabulary_path: str, **columns: str) -> DataFrame:
    """One row per document with its measures, base_failed and kept.

    base_failed: fewer than 20 words, or over 30% of the words in repeated 8-word runs. kept is
    false for those and for documents out of their language's bands: code points per token
    (short texts may deviate more, by the square root of their words), token entropy (compared
    with texts of about as many tokens, from below only) and byte-fallback share (from above).
    Bands come from all documents that pass the base rules; documents of a NULL language form a
    group of their own. A NULL or empty text has no words and is not kept. Repeated rows are
    judged alike, and each gives a row.

    vocabulary_path: a SentencePiece model with byte fallback, readable on every executor.
    columns: id_col, text_col and lang_col, when they are not doc_id, text and lang.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measures = written(
        text_measures(docs, vocabulary_path, **columns)
        .withColumn("base_failed", base_failed)
        .withColumn("chars_per_token", F.col("word_chars") / F.nullif("n_tokens", F.lit(0)))
        .withColumn("fallback_share", F.col("n_fallback") / F.nullif("n_tokens", F.lit(0)))
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))), "fertility")

    def median_and_range(column, clean_quartile):
        q = F.percentile_approx(column, [0.5, clean_quartile], 1000)
        return F.struct(q[0].alias("median"), (2 * F.abs(q[1] - q[0])).alias("range"))

    # Copies of a text count once, so that a large group of them doesn't narrow the bands.
    typical = (measures.where(~F.col("base_failed"))
               .select("lang", "length_class", "n_words", "chars_per_token", "fallback_share", "entropy").distinct())
    by_language = typical.groupBy("lang").agg(F.struct(F.percentile_approx("chars_per_token", 0.5, 1000).alias("median")).alias("chars"),
                                              median_and_range("fallback_share", 0.25).alias("fallback"))
    spread = (typical.join(by_language, typical.lang.eqNullSafe(by_language.lang)).drop(by_language.lang)
              .groupBy("lang").agg(F.percentile_approx(
                  F.abs(F.col("chars_per_token") - F.col("chars.median")) * F.sqrt("n_words"), 0.5, 1000).alias("deviation")))
    by_length = typical.groupBy("lang", "length_class").agg(median_and_range("entropy", 0.75).alias("usual_entropy"))
    bands = (by_length.join(by_language, by_length.lang.eqNullSafe(by_language.lang)).drop(by_language.lang))
    bands = (bands.join(spread, bands.lang.eqNullSafe(spread.lang)).drop(spread.lang)
             .withColumnsRenamed({"lang": "band_lang", "length_class": "band_class"}))

    def width(spread_of, least):
        return F.greatest(QUARTILE_RANGES * spread_of, F.lit(least))

    # The quartile range of a symmetric spread is twice its median deviation.
    in_bands = ((F.abs(F.col("chars_per_token") - F.col("chars.median")) * F.sqrt("n_words")
                 <= width(2 * F.col("deviation"), LEAST_CHARS_BAND))
                & (F.col("entropy") >= F.col("usual_entropy.median") - width(F.col("usual_entropy.range"), LEAST_ENTROPY_BAND))
                & (F.col("fallback_share") <= F.col("fallback.median") + width(F.col("fallback.range"), LEAST_FALLBACK_BAND)))
    return (measures.join(bands, measures.lang.eqNullSafe(bands.band_lang)
                          & (measures.length_class == bands.band_class), "left")
            .select(F.col("id").alias(columns.get("id_col", "doc_id")), "n_words", "word_chars", "n_symbols",
                    "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(in_bands, F.lit(False))).alias("kept"),
                    "n_tokens", "chars_per_token", "fallback_share", "entropy"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the quality rules on every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return quality_rules(read_table(spark, data_dir, "documents"), path)

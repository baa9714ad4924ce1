"""Token counts without token ids.

A text is cut into pre-tokens that the tokenizer never merges across: a run of non-space
characters with at most one space before it, or a run of white space. Each distinct pre-token
is given to the tokenizer once per task; a document's count is the sum, over its distinct
pre-tokens, of how often it holds them times their pieces. The pieces' ids are never kept.

The table of counted pre-tokens stays inside its task. Joining a corpus-wide table instead
would shuffle a row for every document and distinct pre-token, which is more data than the
texts themselves, to save a few seconds of encoding per task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table

# Unicode white space, as tokenizers' split patterns understand it.
_WS = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                        0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PRE_TOKEN = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
KEPT_CHARACTERS = 10_000_000  # of counted pre-tokens, at most, before a task starts anew
CONTEXT_TOKENS = 512


class PreTokenCounter:
    """Counts tokens of texts as a byte-level tokenizer file gives them."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._pieces: dict[str, int] = {}
        self._characters = 0

    def count(self, text: str) -> int:
        parts = self._added.split(text) if self._added else [text]
        frequency = Counter()
        for part in parts:
            frequency.update(PRE_TOKEN.findall(part))
        pieces = self._pieces
        new = [p for p in frequency if p not in pieces]
        if new:
            if self._characters > KEPT_CHARACTERS:
                pieces.clear()
                self._characters, new = 0, list(frequency)
            self._characters += sum(map(len, new))
            for p, e in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                pieces[p] = len(e)
        return len(parts) - 1 + sum(pieces[p] * n for p, n in frequency.items())


def count_tokens(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_bytes (UTF-8) and n_tokens.

    Special strings inside a text count as the library counts them by default: one token each.
    A NULL or empty text has no bytes and no tokens. Repeated rows and NULL ids are kept as
    they are; other columns are ignored. tokenizer_path: a byte-level BPE file of the
    tokenizers library, readable on every executor.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PreTokenCounter(tokenizer_path)
        for batch in batches:
            tokens = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                  names=schema.names)

    text = F.col(text_col)
    return (docs.select(F.col(id_col).alias("id"), text, F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .mapInArrow(count, schema).withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, data_dir, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))

"""Documents as compressed files of token ids.

The documents are written in ascending order of their ids, and each text's ids are followed by
an end id. A dataset is a Parquet table with one row per block of whole documents:

- part, before: the block's place, as the number of its writing task and the ids of that task's
  earlier blocks;
- documents, lengths: the block's document ids and their numbers of token ids;
- n_ids, crc32: how many ids the block holds, and the checksum of those ids as little-endian
  unsigned 32-bit integers;
- data: the ids as :mod:`marquee.llm.id_coder` compresses them.

Blocks are decoded independently, so a reader needs only the blocks it asks for.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm import id_coder
from marquee.llm.tables import read_table
from marquee.session import new_work_dir

BLOCK_IDS = 1 << 21
TEXT_BYTES = 1 << 24
END_ID = 1
MARK = " \x01 "         # between words that are tokenized together
JOINED_WORDS = 50
JOINED_TEXTS = 200      # given to the tokenizer at once
STOPS = ".,;:!?"
KEPT_WORDS = 1 << 19    # whose ids a task remembers


class WordTokenizer:
    """Token ids of texts under a tokenizer that never merges across white space.

    Each distinct word of a task is tokenized once, together with many others: the library needs
    a kilobyte and much of its time for every text, however short. Words of letters share their
    ids with those that only differ in what the tokenizer treats apart or alike: stops at the
    end, and the case of A-Z.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        mark = self._encode([MARK])[0]
        self._mark_id = mark[0] if len(mark) == 1 else -1
        # Added tokens are found before all else, so none may fit into words of letters and stops.
        apart = all(re.search(rf"[^\w\s{STOPS}]", t.content) for t in tokenizer.get_added_tokens_decoder().values())
        self._cuts_stops = apart and tokenizer.pre_tokenizer is not None and all(
            len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{stop}")) == 2 for stop in STOPS)
        self._folds_case = apart and tokenizer.normalizer is not None and (
            tokenizer.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase)
        suffix, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _marked(self, groups: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All ids of each group of words, and each word's number of them."""
        joined = pc.binary_join(groups, pa.scalar(MARK, groups.type.value_type)).to_pylist()
        for group, found in zip(groups, self._encode([j + MARK for j in joined])):
            marks = np.flatnonzero(found == self._mark_id)
            if len(marks) == len(group):
                yield np.delete(found, marks), np.diff(marks, prepend=-1) - 1
            else:  # a word has the mark's id itself
                alone = self._encode(group.as_py())
                yield np.concatenate(alone), np.fromiter(map(len, alone), np.int64, len(alone))

    def _unmarked(self, groups: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for words of letters, whose last ids tell them apart."""
        for k, found in enumerate(self._encode(pc.binary_join(groups, pa.scalar(" ", groups.type.value_type)).to_pylist())):
            last = np.flatnonzero(self._ends_word[found])
            if len(last) == len(groups[k]) and last[-1] == len(found) - 1:
                yield found, np.diff(last, prepend=-1)
            else:  # a word is divided or has unknown characters
                yield from self._marked(groups[k:k + 1])

    def _kept(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of each word; only new words are tokenized."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self._words)))
        if len(self._words) + len(new) > KEPT_WORDS:
            self._forget()
            new = words
        letters = pc.utf8_is_alpha(new)
        for some, tokenize in ((new.filter(letters), self._unmarked), (new.filter(pc.invert(letters)), self._marked)):
            ids, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for at in range(0, len(some), JOINED_WORDS * JOINED_TEXTS):
                part = some[at:at + JOINED_WORDS * JOINED_TEXTS]
                ends = np.append(np.arange(0, len(part), JOINED_WORDS), len(part))
                for found, counts in tokenize(pa.ListArray.from_arrays(ends, part)):
                    ids.append(found)
                    lengths.append(counts)
            found = pa.LargeListArray.from_arrays(np.cumsum(np.concatenate(lengths)), np.concatenate(ids))
            self._words, self._ids = pa.concat_arrays([self._words, some]), pa.concat_arrays([self._ids, found])
        return self._ids.take(pc.index_in(words, value_set=self._words))

    def _pieces(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of each word, and the end id as those of one more."""
        stems = pc.ascii_rtrim(words, STOPS) if self._cuts_stops else words
        cut = pc.not_equal(pc.binary_length(stems), pc.binary_length(words))
        # Only after these letters: others can end in a mark once normalized, which would join the stops.
        usual = pc.and_(pc.utf8_is_alpha(stems), pc.or_(pc.invert(cut), pc.match_substring_regex(stems, "[A-Za-zß-öø-ÿ]$")))
        cut = pc.and_(cut, usual)
        stems = pc.if_else(usual, pc.ascii_lower(stems) if self._folds_case else stems, words)
        stops = pc.replace_substring_regex(words.filter(cut), f"^.*[^{STOPS}]", "")
        # The stops of a word, if any, follow its stem.
        cut = cut.to_numpy(zero_copy_only=False)
        stem_at = np.arange(len(words)) + np.cumsum(cut) - cut
        order = np.zeros(len(words) + len(stops), np.int64)
        order[stem_at] = np.arange(len(words))
        order[stem_at[cut] + 1] = len(words) + np.arange(len(stops))
        parts = pa.concat_arrays([stems, stops]).dictionary_encode()
        found = self._kept(parts.dictionary).take(parts.indices.take(pa.array(order)))
        ends = found.offsets.to_numpy()
        ids = np.append(found.values.to_numpy(), np.int32(self._end_id))
        return pa.LargeListArray.from_arrays(np.concatenate([ends[stem_at], ends[-1:], ends[-1:] + 1]), ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and each text's number of them."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        pieces = self._pieces(words.dictionary)
        # The words in order, with the end id as the last word of each text.
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)) + np.arange(len(split))
        order = np.full(len(words) + len(split), len(pieces) - 1, np.int32)
        inside = np.ones(len(order), bool)
        inside[ends] = False
        order[inside] = words.indices.to_numpy(zero_copy_only=False)
        placed = pieces.take(pa.array(order))
        after = placed.offsets.to_numpy()[1:]
        return placed.values.to_numpy(), np.diff(after[ends], prepend=0)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Rows of a batch with about TEXT_BYTES of text at a time."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + TEXT_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, *, end_id: int = END_ID,
                    block_ids: int = BLOCK_IDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every whole text's token ids to a new dataset at path.

    A NULL or empty text has only its end id. NULL document ids come first; documents that share
    an id are each written, in a fixed order. Other columns are ignored. A block ends with the
    document that fills it up to block_ids, so memory is bounded by that and the longest text.
    tokenizer_path: a file of the tokenizers library, readable on every executor, whose
    pre-tokens never span white space.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("documents", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("n_ids", T.LongType()), T.StructField("crc32", T.LongType()), T.StructField("data", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(tokenizer_path, end_id)
        part, before = TaskContext.get().partitionId(), 0
        names, lengths, ids = [], [], []

        def block() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = [pa.array([part], pa.int32()), pa.array([before]),
                   pa.ListArray.from_arrays([0, sum(map(len, names))], pa.concat_arrays(names)),
                   pa.array([np.concatenate(lengths)]), pa.array([len(every)]),
                   pa.array([zlib.crc32(every.astype("<u4"))]), pa.array([id_coder.encode(every)])]
            return pa.record_batch(row, names=schema.names)

        for rows in (s for batch in batches for s in _slices(batch, 1)):
            tokens, counts = tokenize(rows.column(1))
            ends, at = np.cumsum(counts), 0
            while at < len(counts):
                held = sum(map(len, ids))
                done = ends[at - 1] if at else 0
                end = int(np.searchsorted(ends, done + block_ids - held)) + 1
                names.append(rows.column(0)[at:end])
                lengths.append(counts[at:end])
                ids.append(tokens[done:ends[min(end, len(ends)) - 1]])
                if end <= len(counts):
                    yield block()
                    before += sum(map(len, ids))
                    names, lengths, ids = [], [], []
                at = end
        if ids:
            yield block()

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
     .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
     .select("id", "text").mapInArrow(encode, schema).write.parquet(path))


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a dataset: its id, start (ids of all documents before it) and ids.

    ids holds little-endian unsigned 32-bit integers, as numpy.frombuffer(ids, "<u4") reads them.
    A block that doesn't match its checksum raises an error.
    """
    blocks = spark.read.parquet(path)
    # One row per writing task.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (blocks.join(parts.select("part", earlier.alias("earlier")), "part")
              .select((F.col("earlier") + F.col("before")).alias("start"), "documents", "lengths", "n_ids", "crc32", "data"))
    schema = T.StructType([T.StructField(id_col, blocks.schema["documents"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, _, _, n, crc, data = (c[k].as_py() if i not in (1, 2) else None for i, c in enumerate(batch.columns))
                ids = id_coder.decode(data, n).astype("<u4")
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"the block of token ids at {start} in {path} is damaged")
                lengths = batch.column(2)[k].values.to_numpy()
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]))
                texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
                yield pa.record_batch([batch.column(1)[k].values, pa.array(start + ends - lengths), texts.cast(pa.binary())],
                                      names=schema.names)

    return placed.mapInArrow(decode, schema)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and give each document's place, number
    of ids and checksum."""
    path = new_work_dir(spark, "token-ids")
    write_token_ids(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

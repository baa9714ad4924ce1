"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context: the last word, the last two, and so on. A longer context gets
a state only if its next words differ from those of the shorter one by more than chance. Each
state keeps its repeated next words with discounted frequencies and leaves the rest to the next
shorter context, down to single-word frequencies.

How much a context changes the log probability of a next word doesn't depend on the rest of the
text, and a text's score is the sum of such differences. All contexts that end with the same word
form a branch. Every word of the texts is sent once, with the words before it, to the branch of its
contexts, where the branch is grown and the word scored. Branches of frequent words are split.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, written
from marquee.llm.words import Block, Lookup, mix, word_blocks

DEPTH = 4               # words of the longest context
LEAST_COUNT = 2         # occurrences of a context with its next word
KNOWN_SHARE = 2e-7      # of all training words: what is more frequent is broadcast
DISCOUNT = 0.75
UNSEEN = 0.5
START, END = np.uint64(0x57A127ED), np.uint64(0x5EED0E2D)
FOLDS, HELD_OUT_FOLD = 5, 1
MOST_FILTER_BITS = 29
HELD_KEYS = 1 << 21     # counted at once in a task
BRANCH_PLACES = 1_000_000   # words of texts in a branch of the tree, about
SENT_PLACES = 1_000_000     # packed at once in a task
OWN_KEY = 1             # the code of words whose key is sent as well


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with a start before and an end after each text, and where each
    text begins."""
    first = block.first + 2 * np.arange(block.texts + 1)
    symbols = np.full(first[-1], END, np.uint64)
    symbols[first[:-1]] = START
    symbols[np.arange(len(block.hashes)) + 2 * block.owners() + 1] = block.hashes
    return symbols, first


def run_key(context: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The key of a run of words from those of the run without its last and its first word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + tail)


def runs(symbols: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of one word, two words and so on: the places of next words that have such a
    context, the context's key, and the key of the run without its first word."""
    position = np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))
    keys, length = symbols, 1
    while True:
        at = np.flatnonzero(position >= length)
        context, tail = keys[at - 1], keys[at]
        yield at, context, tail
        keys = np.zeros(len(symbols), np.uint64)
        keys[at] = run_key(context, tail)
        length += 1


def marked_keys(table: DataFrame) -> tuple[int, np.ndarray]:
    """A shift, and a bit for each place that the table's keys have after it; at most 64 MB."""
    shift = 64 - min(max((16 * table.count()).bit_length(), 16), MOST_FILTER_BITS)
    place = F.shiftrightunsigned("key", shift)
    words = (table.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (58 - shift), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return shift, bits


class KeyFilter:
    """Tells most keys that a table lacks from those it has.

    Made in the task from :func:`marked_keys`: broadcast objects would need the library there.
    """

    def __init__(self, shift: int, bits: np.ndarray):
        self.shift, self.bits = shift, bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(self.shift)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_words(texts: DataFrame) -> DataFrame:
    """key and count of each word, and of the end of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(b)[0] for b in word_blocks(batch.column(0), fold_case=True)]
            if parts:
                symbols = np.concatenate(parts)
                keys, counts = np.unique(symbols[symbols != START], return_counts=True)
                yield pa.record_batch([keys.view(np.int64), counts.astype(np.int64)], names=["key", "count"])

    return written(texts.mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count")), "word-counts")


def keys_of(parts: list[dict[str, np.ndarray]], name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes that were sent under a name, and the keys of their words."""
    code = joined(parts, name, np.uint32)
    words = keys[code]
    words[code == OWN_KEY] = joined(parts, f"{name}_own", np.uint64)
    return code, words


def payloads(found: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    branch, payload = zip(*found)
    return pa.record_batch([pa.array(branch, pa.int32()), pa.array(payload, pa.binary())], names=["branch", "payload"])


def count_pairs(texts: DataFrame, shared: Broadcast, branches: int) -> DataFrame:
    """key, context, tail and count of the repeated runs of two words."""
    def counted(parts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, bytes]]:
        context, tail, context_code, tail_code = (np.concatenate(x) for x in zip(*parts))
        key, at, counts = np.unique(run_key(context, tail), return_index=True, return_counts=True)
        for branch, own in slices((key % np.uint64(branches)).astype(np.int32)):
            of = at[own]
            first, second = context_code[of], tail_code[of]
            yield branch, packed(context=first, context_own=context[of[first == OWN_KEY]], tail=second,
                                 tail_own=tail[of[second == OWN_KEY]], count=counts[own])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, _, _, marked = shared.value
        code_of, repeated = Lookup(keys[2:], np.arange(2, len(keys), dtype=np.uint32)), KeyFilter(*marked)
        parts, held = [], 0
        for batch in batches:
            for block in word_blocks(batch.column(0), fold_case=True):
                symbols, begins = tokens(block)
                code = code_of(symbols)
                rare = np.flatnonzero(code == 0)
                code[rare] = repeated(symbols[rare])    # OWN_KEY is 1
                at, context, tail = next(runs(symbols, begins))
                usable = (code[at] != 0) & (code[at - 1] != 0)
                parts.append((context[usable], tail[usable], code[at[usable] - 1], code[at[usable]]))
                held += len(parts[-1][0])
                if held >= HELD_KEYS:
                    yield payloads(counted(parts))
                    parts, held = [], 0
        if held:
            yield payloads(counted(parts))

    def add_up(table: pa.Table) -> pa.Table:
        parts = [unpacked(x) for x in table["payload"].to_pylist()]
        (_, context), (_, tail) = (keys_of(parts, name, shared.value[0]) for name in ("context", "tail"))
        key = run_key(context, tail)
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        count = np.add.reduceat(joined(parts, "count", np.int64)[order], starts)
        at, count = order[starts[count >= LEAST_COUNT]], count[count >= LEAST_COUNT]
        return pa.table({"key": key[at].view(np.int64), "context": context[at].view(np.int64), "tail": tail[at].view(np.int64), "count": count})

    return texts.mapInArrow(send, "branch int, payload binary").groupBy("branch").applyInArrow(add_up, "key long, context long, tail long, count long")


def with_words(pairs: DataFrame, counts: DataFrame, scale: float) -> DataFrame:
    """Repeated pairs with seen (of the first word) and usual (the probability of the second)."""
    words = counts.where(F.col("count") >= LEAST_COUNT).select("key", "count", ((F.col("count") + UNSEEN) / scale).alias("p"))
    # As many texts start as end.
    starts = counts.where(F.col("key") == int(END)).select(F.lit(int(START)).alias("key"), "count", F.lit(0.0).alias("p"))
    words = words.unionAll(starts)
    found = (pairs.join(words.select(F.col("key").alias("tail"), F.col("p").alias("usual")), "tail")
             .join(words.select(F.col("key").alias("context"), F.col("count").alias("seen")), "context"))
    return written(found.select("key", "context", "count", "seen", "usual"), "runs")


def first_contexts(pairs: DataFrame, total: int) -> DataFrame:
    """pairs with left: what a first word that is a state leaves to single-word frequencies."""
    states = pairs.groupBy("context").agg(
        F.count("*").alias("n"), F.max("seen").alias("total"), F.sum("count").alias("covered"), F.sum("usual").alias("expected"),
        F.sum(F.col("count") * F.log(F.col("count") / F.col("seen") / F.col("usual"))).alias("gain"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = left_over(*(c.to_numpy() for c in batch.columns[1:]), total)
            kept = np.flatnonzero(~np.isnan(value))
            yield pa.record_batch([batch.column(0).take(pa.array(kept)), pa.array(value[kept])], names=["context", "left"])

    return pairs.join(states.mapInArrow(left, "context long, left double"), "context", "left")


def left_over(n: np.ndarray, seen: np.ndarray, covered: np.ndarray, expected: np.ndarray, gain: np.ndarray, total: int) -> np.ndarray:
    """What contexts leave to the shorter ones, or NaN for those that are no states.

    A context is a state if its next words tell it from the shorter one: the likelihood they gain
    has to exceed what as many free parameters gain by chance.
    """
    others = seen - covered
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(others > 0, others * np.log(others / seen / np.maximum(1 - expected, 1e-12)), 0.0)
    return np.where(gain + rest > 0.5 * np.log(max(total, 2)) * n, (others + DISCOUNT * n) / seen, np.nan)


def estimate(count: np.ndarray, seen: np.ndarray, left: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """The probability of a next word, given that after the shorter context."""
    return np.where(np.isnan(left), usual, (count - DISCOUNT) / seen + left * usual)


def packed(**arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, with bytes of one place together."""
    planes = {k: (x.dtype.str, np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.dtype.itemsize).T)) for k, x in arrays.items()}
    plain = pickle.dumps(planes, protocol=5)
    return len(plain).to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    planes = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))
    return {k: np.ascontiguousarray(x.T).reshape(-1).view(kind) for k, (kind, x) in planes.items()}


def joined(parts: list[dict[str, np.ndarray]], name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(x[name] for x in parts)])


def branch_of(last: np.ndarray, spread: np.ndarray, branches: int) -> np.ndarray:
    """The branch for contexts that end with a word. Frequent words have several (spread)."""
    return (mix(last + np.uint64(0x9E3779B97F4A7C15) * spread) % np.uint64(branches)).astype(np.int32)


def slices(branch: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each branch that occurs, and where it does."""
    order = np.argsort(branch, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(branch[order])) + 1, len(order))
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        if end > start:
            yield int(branch[order[start]]), order[start:end]


class Branch:
    """The contexts that end with some words, and every place in the texts that has one.

    words: by distance, the next word (0) and those before it; 0 where it can't matter.
    """

    def __init__(self, payloads: list[bytes], keys: np.ndarray, values: np.ndarray, depth: int):
        parts = [unpacked(x) for x in payloads]
        texts, runs = [x for x in parts if "row" in x], [x for x in parts if "row" not in x]
        for x in texts:
            x["row"] = np.cumsum(x["row"])  # sent as steps
        self.row, lengths = joined(texts, "row", np.int64), joined(texts, "places", np.int32)
        self.owner = np.repeat(np.arange(len(self.row)), lengths)
        self.trains = joined(texts, "trains", bool)[self.owner]
        self.words = []
        for k in range(depth + 1):
            code, word = keys_of(texts, f"word{k}", keys)
            self.words.append(word)
            if k == 1:
                self.value = values[code]
                rare, of = np.unique(word[code == OWN_KEY], return_inverse=True)
                # All places of a rare word are in one branch.
                self.value[code == OWN_KEY] = np.log10((np.bincount(of, self.trains[code == OWN_KEY], len(rare)) + UNSEEN) / UNSEEN)[of]
        key, at = np.unique(joined(runs, "key", np.uint64), return_index=True)
        self.first = {"key": key} | {name: joined(runs, name, kind)[at] for name, kind in
                                     (("context", np.uint64), ("count", np.int64), ("seen", np.int64), ("usual", np.float64), ("left", np.float64))}

    def levels(self, depth: int, total: int) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
        """For contexts of one word, two and so on: their repeated runs, the places in the texts
        that have such a context, and how much it adds to the log10 probability of the next word."""
        at = np.arange(len(self.owner))
        tail, contexts = self.words[0], self.words[1:]
        usual = np.full(len(at), np.nan)    # NaN unless the run so far is repeated
        for length in range(1, depth + 1):
            # contexts[k]: the run of `length` words that ends k + 1 words before the next one
            if length > 1:
                inside = np.flatnonzero(self.words[length][at] != 0)
                at, tail, usual = at[inside], tail[inside], usual[inside]
                contexts = [run_key(longer[inside], c[inside]) for c, longer in zip(contexts, contexts[1:])]
            context = contexts[0]
            key = run_key(context, tail)
            if length == 1:
                runs = self.first
                possible = np.flatnonzero(tail != 0)
            else:
                possible = np.flatnonzero(~np.isnan(usual))
                runs = self._repeated(at, context, key, usual, possible, total)
            p = estimate(runs["count"], runs["seen"], runs["left"], runs["usual"])
            of, first = np.unique(runs["context"], return_index=True)
            gained = np.log10(np.nan_to_num(Lookup(of, runs["left"][first], 1.0)(context), nan=1.0))
            tail, usual = key, np.full(len(at), np.nan)
            if len(p):
                place = np.minimum(np.searchsorted(runs["key"], key[possible]), len(p) - 1)
                same = runs["key"][place] == key[possible]
                possible, place = possible[same], place[same]
                usual[possible] = p[place]
                gained[possible] = np.log10(p / runs["usual"])[place]
            yield runs | {"p": p}, at, gained

    def _repeated(self, at: np.ndarray, context: np.ndarray, key: np.ndarray, usual: np.ndarray, possible: np.ndarray, total: int) -> dict[str, np.ndarray]:
        trains = self.trains[at]
        possible = possible[trains[possible]]
        possible = possible[np.argsort(key[possible])]
        starts = np.flatnonzero(np.diff(key[possible], prepend=~key[possible[:1]]))
        count = np.diff(starts, append=len(possible))
        starts, count = starts[count >= LEAST_COUNT], count[count >= LEAST_COUNT]
        found = possible[starts]
        of, run_of = np.unique(context[found], return_inverse=True)
        seen_at = np.sort(context[trains])
        seen = np.searchsorted(seen_at, of, "right") - np.searchsorted(seen_at, of)
        sums = [np.bincount(run_of, x, len(of)) for x in (
            count, usual[found], count * np.log(count / seen[run_of] / usual[found]))]
        left = left_over(np.bincount(run_of, minlength=len(of)), seen, *sums, total)
        return {"key": key[found], "context": context[found], "count": count, "seen": seen[run_of], "usual": usual[found], "left": left[run_of]}


def with_branches(docs: DataFrame, counts: DataFrame, total: int, scale: float, depth: int,
                  grown: Callable[[Branch], pa.Table], schema: str) -> DataFrame:
    """What `grown` makes of each branch of the suffix tree. docs: row, trains and text.

    Each word of the texts is sent once, with those before it, to the branch of its contexts.
    """
    spark = docs.sparkSession
    least = max(LEAST_COUNT, KNOWN_SHARE * total)
    known = counts.where(F.col("count") >= least).select("key", "count").orderBy(F.desc("count"), "key").toArrow()
    ends = counts.where(F.col("key") == int(END)).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # Codes of words: 0 for none, 1 for a rare word whose key is sent, then START and the frequent ones.
    keys = np.concatenate([np.array([0, 0, START], np.uint64), known["key"].to_numpy().view(np.uint64)])
    seen = np.concatenate([[0, 0, ends], known["count"].to_numpy()])
    values = np.log10((seen + UNSEEN) / UNSEEN)
    values[2] = 0
    branches = int(total * FOLDS / (FOLDS - 1) / BRANCH_PLACES) + 1
    spread = (seen / (BRANCH_PLACES / 4)).astype(np.uint64) + np.uint64(1)
    rare = marked_keys(counts.where((F.col("count") >= LEAST_COUNT) & (F.col("count") < least)))
    shared = spark.sparkContext.broadcast((keys, values, spread, rare))
    pairs = with_words(count_pairs(docs.where("trains").select("text"), shared, branches), counts, scale)
    repeated_pairs = spark.sparkContext.broadcast(marked_keys(pairs))

    def packed_places(parts: list[tuple]) -> Iterator[tuple[int, bytes]]:
        _, _, spread, _ = shared.value
        rows, trains, owner, codes, words = (np.concatenate(x, axis=-1) for x in zip(*parts))
        owner = owner + np.repeat(np.cumsum([0, *(len(x[0]) for x in parts[:-1])]), [len(x[2]) for x in parts])
        # The word before the last spreads a frequent one; where there is none, longer contexts aren't either.
        by = np.where(codes[2] != 0, words[2], words[0]) if depth > 1 else words[0]
        for branch, at in slices(branch_of(words[1], mix(by) % spread[codes[1]], branches)):
            texts, places = np.unique(owner[at], return_counts=True)
            arrays = {"row": np.diff(rows[texts], prepend=0), "trains": trains[texts], "places": places.astype(np.int32)}
            for k in range(depth + 1):
                code = codes[k][at]
                arrays |= {f"word{k}": code, f"word{k}_own": words[k][at[code == OWN_KEY]]}
            yield branch, packed(**arrays)

    def send_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value[0]
        code_of, repeated = Lookup(keys[2:], np.arange(2, len(keys), dtype=np.uint32), OWN_KEY), KeyFilter(*repeated_pairs.value)
        parts, held = [], 0
        for batch in batches:
            rows, trains = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(2), fold_case=True):
                symbols, begins = tokens(block)
                owner = np.repeat(np.arange(block.texts), np.diff(begins))
                code, at = code_of(symbols), np.flatnonzero(symbols != START)
                in_pair = np.zeros(len(symbols), bool)      # with the word before
                in_pair[at] = repeated(run_key(symbols[at - 1], symbols[at]))
                codes = [np.where(in_pair[at], code[at], np.uint32(0)), code[at - 1]]
                for k in range(2, depth + 1):
                    # No repeated run goes beyond a pair that isn't.
                    codes.append(np.where((codes[-1] != 0) & in_pair[np.maximum(at - k + 1, 0)], code[np.maximum(at - k, 0)], np.uint32(0)))
                own = slice(block.row, block.row + block.texts)
                parts.append((rows[own], trains[own], owner[at], np.stack(codes), np.stack([symbols[np.maximum(at - k, 0)] for k in range(depth + 1)])))
                held += len(at)
                if held >= SENT_PLACES:
                    yield payloads(packed_places(parts))
                    parts, held = [], 0
        if held:
            yield payloads(packed_places(parts))

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, _, spread, _ = shared.value
        copies_of = Lookup(keys[2:], spread[2:], 1)
        for batch in batches:
            columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            columns |= {n: columns[n].view(np.uint64) for n in ("key", "context")}
            copies = copies_of(columns["context"]).astype(np.int64)
            at = np.repeat(np.arange(len(copies)), copies)
            copy = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            found = [(b, packed(**{n: c[at[own]] for n, c in columns.items()}))
                     for b, own in slices(branch_of(columns["context"][at], copy.astype(np.uint64), branches))]
            if found:
                yield payloads(found)

    def grow(table: pa.Table) -> pa.Table:
        keys, values, _, _ = shared.value
        return grown(Branch(table["payload"].to_pylist(), keys, values, depth))

    sent = (docs.select("row", "trains", "text").mapInArrow(send_places, "branch int, payload binary")
            .unionAll(first_contexts(pairs, total).select("key", "context", "count", "seen", "usual", "left").mapInArrow(send_runs, "branch int, payload binary")))
    return sent.groupBy("branch").applyInArrow(grow, schema)


def grow_tree(texts: DataFrame, counts: DataFrame, total: int, scale: float, depth: int = DEPTH) -> tuple[DataFrame, int]:
    """The suffix tree of training texts, and the length of its longest context.

    The tree has a key, a count and a value: for the inverted key of a context, the log10 of what
    it leaves to the shorter one; for a run of a context and a next word, what has to be added
    to that. counts: of the words; total: their sum; scale: what smoothed counts are divided by.
    """
    def states(branch: Branch) -> pa.Table:
        tables = []
        for length, (runs, _, _) in enumerate(branch.levels(depth, total), 1):
            kept = ~np.isnan(runs["left"])
            runs = {k: x[kept] for k, x in runs.items()}
            context, at = np.unique(runs["context"], return_index=True)
            tables.append(pa.table({
                "length": np.full(len(at) + kept.sum(), length, np.int32),
                "key": np.concatenate([runs["key"], ~context]).view(np.int64),
                "count": np.concatenate([runs["count"], runs["seen"][at]]).astype(np.int64),
                "value": np.log10(np.concatenate([runs["p"] / runs["usual"] / runs["left"], runs["left"][at]]))}))
        return pa.concat_tables(tables)

    docs = texts.select(F.lit(0).cast("long").alias("row"), F.lit(True).alias("trains"), F.col(texts.columns[0]).alias("text"))
    # Contexts of frequent words are in several branches.
    tree = written(with_branches(docs, counts, total, scale, depth, states, "length int, key long, count long, value double")
                   .dropDuplicates(["key"]), "suffix-tree")
    return tree.drop("length"), tree.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]


def score_texts(docs: DataFrame, *, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, and base_score and score: the log10 probability of the text
    under smoothed single-word frequencies and under the suffix tree.

    A-Z count as a-z. A NULL or empty text is just its end. Documents of NULL id train. Repeated
    rows train and are scored each. With no training text every token is equally unlikely.
    depth: words of the longest context. Copies of texts with small edits give ever longer ones.
    """
    # Row numbers tell repeated documents apart.
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("trains", ~held_out(F.col("id")))
    counts = count_words(docs.where("trains").select("text"))
    total, distinct, ends = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"),
                                       F.coalesce(F.sum(F.when(F.col("key") == int(END), F.col("count"))), F.lit(0))).first()
    scale = total + UNSEEN * (distinct + 1)

    def score(branch: Branch) -> pa.Table:
        gained = np.zeros(len(branch.owner))
        for _, at, value in branch.levels(depth, total):
            # A longer context changes what the shorter one gives.
            gained[at] += value
        texts = len(branch.row)
        row, of = np.unique(branch.row, return_inverse=True)
        of = of[branch.owner] if texts else branch.owner
        sums = [np.bincount(of, x, len(row)) for x in (np.ones(len(of)), branch.value > 0, branch.value, gained)]
        return pa.table({"row": row, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base": sums[2], "gained": sums[3]})

    # Each word counts where it is the last of a context. The end never is: it is added here.
    end = float(np.log10((ends + UNSEEN) / UNSEEN))
    unseen = float(np.log10(UNSEEN / scale))
    scores = (with_branches(docs, counts, total, scale, depth, score, "row long, n_tokens long, n_known long, base double, gained double")
              .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "gained")))
              .withColumn("base_score", F.col("base") + end + F.col("n_tokens") * unseen))
    return (docs.select("row", "id").join(scores, "row")
            .select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "n_tokens",
                    (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", (F.col("base_score") + F.col("gained")).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, under a model that hasn't seen one fifth of them."""
    return score_texts(read_table(spark, data_dir, "documents"))

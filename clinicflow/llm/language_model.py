"""Language-model scores by context-tree weighting over bytes.

A text is its words (A-Z in lower case, cut at ASCII white space), each closed by a space, and an end. Each byte is
eight binary decisions; each decision is predicted from the bytes before it, at every depth from none to DEPTH at once.
A node of the context tree holds a Krichevsky-Trofimov estimate of its decisions; weighting the node against its
children, from the leaves to the root, gives every depth the share that the training data earn it. Contexts reach into
the word before. Only a word's first four bytes see it, and of it only the last four, so a word's chance is that of its
joint (these eight bytes) times that of its other bytes; each distinct joint and each distinct word is scored once.

Of a word's training count n, n - DISCOUNT counts for the word as a whole, and what all words give up goes to the tree.
A text's chance is the mean of two: with this share for the tree, and with half of every word left to the tree, which
wins where words depend on the ones before. Small shares of each word's chance come from the text itself: how often its
earlier words were this one, and how often this one followed the same word before. The chances of all possible texts
add up to one.

Everything that grows with the corpus (word counts, contexts, the tree) is a distributed table. Texts are read once, in
blocks, and kept as numbers of their block's words. A block deals its distinct words over the parts of the vocabulary,
which send back what it needs to know about them. Both ways they travel in packed runs, not as a row for each word.

Null and empty texts consist of the end alone. Without any training text every byte has a chance of 1/256.
"""

from __future__ import annotations

import itertools
import math
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import drop_shuffles, slices, staged, temporary_tables, text_bytes

DEPTH = 5
# Contexts with the same last bytes, so many, are handled in one place; and about how many contexts at a time.
SHARED = 3
TREE_CONTEXTS = 200_000
# Blocks are scored in so many turns, as then all texts move.
TURNS = 2
# Text in a block of documents, and text whose words fill a part of the vocabulary.
BLOCK_BYTES = 24_000_000
PART_BYTES = 30_000_000
# Text that is numbered and scored together; bounds the memory of the arrays. A longer text is handled alone.
PASS_BYTES = 2_000_000
END = b"\n"
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT = 0.75
# Shares of a word's chance that the text's earlier words decide, alone and after the word before; the second one
# is reached slowly, as that word has come up more often than FOLLOW_FROM times.
EARLIER_SHARE = 0.1
FOLLOW_SHARE = 0.3
FOLLOW_FROM = 5

Keep = Callable[[DataFrame, str], DataFrame]


def _packed(columns: dict[str, pa.Array]) -> bytes:
    rows = pa.record_batch(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return out.getvalue().to_pybytes()


def _unpacked(run: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(run.as_buffer()).read_all()


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the sum of n for each."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[first], np.add.reduceat(n[order], first) if len(codes) else n


def _blocks(documents: DataFrame, keep: Keep) -> DataFrame:
    """Rows (key, text, train) as blocks of about BLOCK_BYTES of text: the words of a block, numbered, and its texts as
    runs of these numbers.

    A row (block, kind, n_bytes, n, run) is a run of texts with its size and its number of training tokens, or all
    words of a block, or all its joints, each with how often the block's training texts hold it. The texts themselves
    aren't needed again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def row(kind: str, columns: dict, n_bytes: int = 0, n: int = 0) -> pa.RecordBatch:
            values = {"block": block, "kind": kind, "n_bytes": n_bytes, "n": n, "run": _packed(columns)}
            return pa.RecordBatch.from_pylist([values], layout)

        def words() -> Iterator[pa.RecordBatch]:
            n = np.zeros(len(places), np.int64)
            for count in counts:
                n[: len(count)] += count
            numbers = {"tail": pa.array(tails.astype(np.uint32)), "head": pa.array(heads.astype(np.uint32))}
            yield row("words", {"item": pa.array(list(places), pa.binary()), "n": pa.array(n), **numbers})
            codes, n = _summed(np.concatenate([c for c, _ in joined]), np.concatenate([n for _, n in joined]))
            yield row("joints", {"item": pa.array(codes), "n": pa.array(n)})

        block = TaskContext.get().partitionId() << 32
        places, counts, joined, held = defaultdict(itertools.count().__next__), [], [], 0
        tails, heads = edges([])
        for batch in batches:
            for part in slices(batch, "text", PASS_BYTES):
                tokens, ends, sizes = array("i"), [0], []
                for value in text_bytes(part.column("text")):
                    tokens.extend(map(places.__getitem__, value.lower().split()))
                    tokens.append(places[END])
                    ends.append(len(tokens))
                    sizes.append(len(value))
                held += sum(sizes)
                tokens = np.frombuffer(tokens, np.int32)
                train = part.column("train").to_numpy(zero_copy_only=False)
                learnt = np.repeat(train, np.diff(ends))
                counts.append(np.bincount(tokens[learnt]))
                new = edges(list(itertools.islice(places, len(tails), None)))
                tails, heads = np.concatenate([tails, new[0]]), np.concatenate([heads, new[1]])
                joined.append(_summed(joints(tails, heads, tokens, np.array(ends[:-1])), learnt.astype(np.int32)))
                texts = pa.LargeListArray.from_arrays(ends, tokens)
                columns = {"key": part.column("key"), "train": part.column("train"), "tokens": texts, "n_bytes": pa.array(sizes)}
                yield row("texts", columns, sum(sizes), int(learnt.sum()))
                if held >= BLOCK_BYTES:
                    yield from words()
                    block += 1
                    places, counts, joined, held = defaultdict(itertools.count().__next__), [], [], 0
                    tails, heads = edges([])
        if places:
            yield from words()

    layout = pa.schema(
        {"block": pa.int64(), "kind": pa.string(), "n_bytes": pa.int64(), "n": pa.int64(), "run": pa.binary()}
    )
    made = documents.mapInArrow(run, "block: bigint, kind: string, n_bytes: bigint, n: bigint, run: binary")
    return keep(made, "language_model_blocks")


def part_numbers(items: pa.ChunkedArray, parts: int) -> np.ndarray:
    """The part of the vocabulary that each word or joint belongs to: words have the first `parts`, joints the others.

    Joints with the same two bytes on each side of the space are in one part, as they share contexts.
    """
    words = pa.types.is_binary(items.type)
    hashes = word_hashes(items) if words else (items.to_numpy() >> 16 & 0xFFFFFFFF).astype(np.uint64)
    return (hashes * HASH_FACTOR >> np.uint64(32)).astype(np.int64) % parts + (0 if words else parts)


def word_hashes(words: pa.ChunkedArray) -> np.ndarray:
    """A polynomial of each word's bytes; no word is empty."""
    text = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_FACTOR))
    return np.add.reduceat(text * powers[np.arange(len(text)) - np.repeat(starts, lengths)], starts)


def _vocabulary(blocks: DataFrame, parts: int, keep: Keep) -> DataFrame:
    """(part, block, run): the words and joints of each block, with their counts, dealt over the parts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, run in zip(batch.column("block"), batch.column("run")):
                items = _unpacked(run).select(["item", "n"]).combine_chunks()
                numbers = part_numbers(items.column("item"), parts)
                order = np.argsort(numbers, kind="stable")
                items, found, starts = items.take(order), *np.unique(numbers[order], return_index=True)
                for part, start, end in zip(found, starts, [*starts[1:], len(order)]):
                    own = items.slice(start, end - start)
                    packed = _packed({c: own.column(c).combine_chunks() for c in own.column_names})
                    row = {"part": pa.array([part], pa.int32()), "block": [block.as_py()], "run": [packed]}
                    yield pa.RecordBatch.from_pydict(row)

    words = blocks.filter(F.col("kind") != "texts").select("block", "run")
    return keep(words.mapInArrow(deal, "part: int, block: bigint, run: binary"), "vocabulary")


def edges(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's last four bytes and its first four (with the closing space) as numbers.

    Shorter words have spaces before them and zeros after their closing space.
    """
    tails = b"".join([w[-4:].rjust(4) for w in words])
    heads = b"".join([(w if w == END else w[:4] + b" ")[:4].ljust(4, b"\0") for w in words])
    return tuple(np.frombuffer(x, ">u4").astype(np.int64) for x in (tails, heads))


def joints(tails: np.ndarray, heads: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of the tokens, the end of the word before it and its own head as one number."""
    before = np.roll(tails[tokens], 1)
    before[starts] = int.from_bytes(b"    ")
    return before << 32 | heads[tokens]


def word_contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of a word from the fifth on, the DEPTH bytes before it and itself as one number; and their count
    per word."""
    parts = [b"" if w == END else b" " + w + b" " for w in words]
    text = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    sizes = np.maximum(lengths - DEPTH, 0)
    at = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    codes = np.zeros(len(at), np.int64)
    for i in range(DEPTH + 1):
        codes = codes << 8 | text[at + i]
    return codes, sizes


def joint_contexts(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for the first four bytes of a word, whose contexts reach into the word before."""
    tail, head = joined >> 32 & 0xFFFFFFFF, joined & 0xFFFFFFFF
    codes, there = np.empty((len(joined), 4), np.int64), np.ones((len(joined), 4), bool)
    for i in range(4):
        codes[:, i] = (tail << 8 * (i + 2) | 32 << 8 * (i + 1) | head >> 8 * (3 - i)) & (1 << 8 * (DEPTH + 1)) - 1
        if i:
            last = codes[:, i - 1] & 255
            there[:, i] = there[:, i - 1] & (last != 32) & (last != END[0])
    return codes[there], there.sum(axis=1)


def contexts(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of words or joints, and their count for each."""
    return word_contexts(items.to_pylist()) if pa.types.is_binary(items.type) else joint_contexts(items.to_numpy())


def _merged(runs: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray, list[int]]:
    """The distinct words or joints of several runs and their counts; for each row of the runs which one it is, and the
    runs' lengths."""
    tables = [_unpacked(run) for run in runs]
    rows = pa.concat_tables(tables).combine_chunks()
    items = rows.column("item").combine_chunks().dictionary_encode()
    at = items.indices.to_numpy()
    n = np.bincount(at, rows.column("n").to_numpy(), len(items.dictionary)).astype(np.int64)
    return items.dictionary, n, at, [t.num_rows for t in tables]


def _needed_contexts(vocabulary: DataFrame) -> DataFrame:
    """(part, context, n): the contexts in each part of the vocabulary, and how often its training words hold them.

    One more row, without a context, has the number of different training words in the part.
    """

    def needed(rows: pa.Table) -> pa.Table:
        items, n, _, _ = _merged(rows.column("run"))
        codes, sizes = contexts(items)
        codes, counts = _summed(codes, np.repeat(n, sizes))
        words = np.count_nonzero(n) if pa.types.is_binary(items.type) else 0
        none = np.arange(len(codes) + 1) == len(codes)
        part = np.full(len(none), rows.column("part")[0].as_py(), np.int32)
        return pa.table({"part": part, "context": pa.array(np.append(codes, 0), mask=none), "n": np.append(counts, words)})

    return vocabulary.groupBy("part").applyInArrow(needed, "part: int, context: bigint, n: bigint")


def log_gamma(x, log: Callable):
    """The logarithm of the gamma function for x > 0, by Stirling's series from x + 7 on; of columns or arrays."""
    z, shift = x + 7, x
    for i in range(1, 7):
        shift = shift * (x + i)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * log(z) - z + 0.5 * math.log(2 * math.pi) + series - log(shift)


def _estimate(zeros, ones, log: Callable):
    """The logarithm of the Krichevsky-Trofimov estimate of a node's decisions."""
    both = log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log)
    return both - log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


class Subtrees:
    """The part of the context tree with SHARED bytes of context or more.

    The contexts must include all that end in the same SHARED bytes. A node's lowest byte names a decision: a one,
    then the bits decided so far.
    """

    def __init__(self, contexts: np.ndarray, n: np.ndarray):
        k, byte = np.arange(8), (contexts & 255)[:, None]
        self.bits = byte >> (7 - k) & 1
        nodes, at = np.unique(contexts[:, None] - byte + (1 << k) + (byte >> (8 - k)), return_inverse=True)
        zeros, ones = (np.bincount(at.ravel(), (n[:, None] * b).ravel(), len(nodes)) for b in (1 - self.bits, self.bits))
        # Per level, deepest first: nodes, zeros, ones, what deeper levels make of them, and each lower node's place here.
        self.levels = [(nodes, zeros, ones, None, at.ravel())]
        weighted = _estimate(zeros, ones, np.log)
        for depth in range(DEPTH - 1, SHARED - 1, -1):
            nodes, at = np.unique(nodes & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
            zeros, ones, deeper = (np.bincount(at, x, len(nodes)) for x in (zeros, ones, weighted))
            self.levels.append((nodes, zeros, ones, deeper, at))
            weighted = np.logaddexp(_estimate(zeros, ones, np.log), deeper) - math.log(2)

    def log10_chances(self, chance: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The chance of each context's last byte.

        `chance` is what shallower contexts contribute to the top level's nodes, and `rest` the share that they leave.
        """
        for _, zeros, ones, deeper, below in self.levels[:0:-1]:
            stay = rest / (1 + np.exp(np.minimum(deeper - _estimate(zeros, ones, np.log), 700)))
            chance = (chance + stay * (ones + 0.5) / (zeros + ones + 1))[below]
            rest = (rest - stay)[below]
        _, zeros, ones, _, at = self.levels[0]
        one = (chance + rest * (ones + 0.5) / (zeros + ones + 1))[at].reshape(-1, 8)
        return np.log10(np.where(self.bits == 1, one, 1 - one)).sum(axis=1)


def _subtrees(counts: DataFrame, keep: Keep) -> DataFrame:
    """The contexts as blocks of whole subtrees, and the nodes at their top.

    A row is either a block's contexts (block, data) or a node (block, node, zeros, ones, deeper).
    """
    layout = pa.schema(
        {"block": pa.int64(), "data": pa.binary(), "node": pa.int64(), "zeros": pa.float64(), "ones": pa.float64(), "deeper": pa.float64()}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def made() -> Iterator[pa.RecordBatch]:
            codes, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in held]), len(codes)).astype(np.int64)
            data = _packed({"context": pa.array(codes), "n": pa.array(n)})
            nodes, zeros, ones, deeper, _ = Subtrees(codes, n).levels[-1]
            rest = [pa.nulls(1, f.type) for f in layout][2:]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([data], pa.binary()), *rest], schema=layout)
            columns = [np.full(len(nodes), block), pa.nulls(len(nodes), pa.binary()), nodes, zeros, ones, deeper]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=layout)

        block, held, size, last = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            codes, n = (batch.column(c).to_numpy() for c in ("context", "n"))
            shared = codes >> 8 & (1 << 8 * SHARED) - 1
            if size >= TREE_CONTEXTS:
                start = np.searchsorted(shared, last, side="right")
                held.append((codes[:start], n[:start]))
                if start == len(codes):
                    continue
                yield from made()
                block, held, size = block + 1, [], 0
                shared, codes, n = shared[start:], codes[start:], n[start:]
            held.append((codes, n))
            size, last = size + len(codes), shared[-1] if len(shared) else last
        if size:
            yield from made()

    shared = F.shiftright("context", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    dealt = counts.select("context", "n").repartition(shared).sortWithinPartitions(shared)
    schema = "block: bigint, data: binary, node: bigint, zeros: double, ones: double, deeper: double"
    return keep(dealt.mapInArrow(run, schema), "context_subtrees")


def _context_tree(counts: DataFrame, keep: Keep = staged) -> DataFrame:
    """(context, log10_p) for each context of the rows (context, n): the weighted chance of its last byte.

    Contexts that share their last SHARED bytes are handled together, and only the tree's top is spread over rows.
    """
    blocks = _subtrees(counts, keep)
    estimate = _estimate(F.col("zeros"), F.col("ones"), F.log)
    high, low = F.greatest(estimate, "deeper"), F.least(estimate, "deeper")
    weighted = high + F.log1p(F.exp(low - high)) - math.log(2)
    levels = [blocks.filter(F.col("node").isNotNull()).drop("data")]
    for depth in range(SHARED - 1, -1, -1):
        parent = F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)
        level = levels[-1].select(parent.alias("node"), "zeros", "ones", weighted.alias("weighted")).groupBy("node")
        level = level.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        levels.append(keep(level, "context_tree"))

    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    reached = levels[-1].withColumns({"chance": F.lit(0.0), "rest": F.lit(1.0)})
    for depth, level in zip(range(1, SHARED + 1), levels[-2::-1]):
        stay = F.col("rest") / (1 + F.exp(F.least(F.col("deeper") - estimate, F.lit(700.0))))
        above = reached.select(
            F.col("node").alias("above"), (F.col("chance") + stay * one).alias("chance"), (F.col("rest") - stay).alias("rest")
        )
        parent = F.col("node").bitwiseAND((1 << 8 * depth) - 1)
        reached = level.join(above, parent == F.col("above")).drop("above")

    def finish(mine: pa.Table, top: pa.Table) -> pa.Table:
        held = pa.ipc.open_stream(mine.column("data")[0].as_py()).read_all()
        codes, n = (held.column(c).to_numpy() for c in ("context", "n"))
        order = np.argsort(top.column("node").to_numpy())
        shares = (top.column(c).to_numpy()[order] for c in ("chance", "rest"))
        return pa.table({"context": codes, "log10_p": Subtrees(codes, n).log10_chances(*shares)})

    data = blocks.filter(F.col("data").isNotNull()).select(F.col("block").alias("owner"), "data")
    tops = reached.select("block", "node", "chance", "rest")
    return data.groupBy("owner").cogroup(tops.groupBy("block")).applyInArrow(finish, "context: bigint, log10_p: double")


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return order[np.searchsorted(keys, wanted, sorter=order)]


def word_scores(vocabulary: DataFrame, needed: DataFrame, keep: Keep = staged) -> DataFrame:
    """(block, part, run) for each run of the vocabulary: how likely the tree spells its parts of words, and the words'
    counts in all training texts.

    log10_p has single precision, as it goes to every block that holds the word; sums over words are in double.
    """
    needed = needed.filter(F.col("context").isNotNull())
    known = needed.select("part", "context").join(_context_tree(needed.select("context", "n"), keep), "context")

    def score(mine: pa.Table, values: pa.Table) -> pa.Table:
        items, n, at, lengths = _merged(mine.column("run"))
        codes, sizes = contexts(items)
        chance = values.column("log10_p").to_numpy()[_lookup(values.column("context").to_numpy(), codes)]
        total = np.bincount(np.repeat(np.arange(len(items)), sizes), chance, len(items)).astype(np.float32)
        found = {"log10_p": total} | ({"n": n} if pa.types.is_binary(items.type) else {})
        places = np.split(at, np.cumsum(lengths)[:-1])
        runs = [_packed({k: pa.array(v[own]) for k, v in found.items()}) for own in places]
        return pa.table({"block": mine.column("block"), "part": mine.column("part"), "run": pa.array(runs, pa.binary())})

    pairs = vocabulary.groupBy("part").cogroup(known.groupBy("part"))
    return pairs.applyInArrow(score, "block: bigint, part: int, run: binary")


def _log10_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of two chances given by their logarithms."""
    return np.logaddexp(a * math.log(10), b * math.log(10)) / math.log(10)


def _earlier(groups: np.ndarray) -> np.ndarray:
    """For each item, how many items before it are in its group."""
    size = len(groups)
    if groups.max() < 2**62 // size:  # sorting the numbers themselves is faster
        order = np.sort(groups * size + np.arange(size)) % size
    else:
        order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(ordered)) + 1])
    out = np.empty(len(groups), np.int64)
    out[order] = np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))
    return out


def with_own_words(chance: np.ndarray, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """log10 chances of the tokens of several texts, with the shares that each text's earlier words decide.

    `chance` can have several rows of chances for the same tokens.
    """
    sizes = np.diff(ends, prepend=0)
    tokens, texts = tokens.astype(np.int64), np.repeat(np.arange(len(ends)), sizes)
    place = np.arange(len(tokens)) - np.repeat(ends - sizes, sizes)
    kinds = int(tokens.max()) + 2
    before = texts * kinds + np.where(place > 0, np.roll(tokens, 1), kinds - 1)
    pairs = np.unique(before, return_inverse=True)[1] * kinds + tokens
    came, followed = _earlier(before), _earlier(pairs)
    again = _earlier(texts * kinds + tokens)
    follow = FOLLOW_SHARE * came / (came + FOLLOW_FROM)
    alone = np.where(place > 0, EARLIER_SHARE, 0.0) * (1 - follow)
    own = follow * followed / np.maximum(came, 1) + alone * again / np.maximum(place, 1)
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(own), np.log(1 - follow - alone) + chance * math.log(10)) / math.log(10)


def held_out(key: Column) -> Column:
    """A tenth of the documents, chosen by a checksum of the id, isn't learnt from."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(10)) == 0


def score_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `documents`: key, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    score is the log10 of the text's chance under the context tree, base_score the same under smoothed word counts.
    bits_per_byte is the length of the text's code by that score, for each of its bytes and the end.
    A row without an id is learnt from.
    """
    train = ~F.coalesce(held_out(F.col(key)), F.lit(False))
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), train.alias("train"))
    with temporary_tables() as keep:
        return staged(_scored(rows, keep), "document_likelihoods").withColumnRenamed("key", key)


def _scored(rows: DataFrame, keep: Keep) -> DataFrame:
    blocks = _blocks(rows, keep)
    n_bytes, total = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_bytes", "n")]).first()
    parts = max(1, math.ceil(n_bytes / PART_BYTES))
    with temporary_tables() as only_here:
        vocabulary = _vocabulary(blocks, parts, only_here)
        needed = only_here(_needed_contexts(vocabulary), "vocabulary_contexts")
        distinct = needed.filter(F.col("context").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        scored = keep(word_scores(vocabulary, needed, only_here), "word_scores")
    smooth = total + 0.1 * (distinct + 1)

    def in_place(items: pa.ChunkedArray, found: list[pa.Table], column: str) -> np.ndarray:
        """What the parts of the vocabulary, in order, sent back for a block's words or joints."""
        out = np.concatenate([t.column(column).to_numpy() for t in found])
        order = np.argsort(part_numbers(items, parts), kind="stable")
        back = np.empty_like(out)
        back[order] = out
        return back

    def score(mine: pa.Table, values: pa.Table) -> pa.Table:
        words, joined = (_unpacked(mine.filter(pc.field("kind") == k).column("run")[0]) for k in ("words", "joints"))
        values = values.sort_by("part")
        of_words = pc.field("part") < parts
        known, spelt = ([_unpacked(run) for run in values.filter(x).column("run")] for x in (of_words, ~of_words))
        counts, rests = (in_place(words.column("item"), known, c) for c in ("n", "log10_p"))
        starts = in_place(joined.column("item"), spelt, "log10_p")
        tails, heads = (words.column(c).to_numpy().astype(np.int64) for c in ("tail", "head"))
        codes = joined.column("item").to_numpy()
        base = np.log10((counts + 0.1) / smooth)
        with np.errstate(divide="ignore"):
            whole = np.log10(np.maximum(counts - DISCOUNT, 0) / max(total, 1))

        def chances(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
            """Two rows of chances, with the tree's small and large share."""
            wanted = joints(tails, heads, tokens, firsts)
            order, at = np.argsort(wanted), np.empty(len(wanted), np.int64)
            at[order] = np.searchsorted(codes, wanted[order])
            tree = rests[tokens].astype(np.float64) + starts[at]
            if not total:
                return np.stack([tree, tree])
            small = _log10_sum(whole[tokens], math.log10(DISCOUNT * distinct / total) + tree)
            return np.stack([small, _log10_sum(small, tree) - math.log10(2)])

        texts = mine.filter(pc.field("kind") == "texts").column("run")
        return pa.concat_tables([score_run(run, counts > 0, base, chances) for run in texts])

    def score_run(run: pa.Scalar, seen: np.ndarray, base: np.ndarray, chances: Callable) -> pa.Table:
        texts = _unpacked(run).combine_chunks()
        lists = texts.column("tokens").chunk(0)
        tokens, ends = lists.values.to_numpy(), lists.offsets.to_numpy()[1:]
        starts = ends - np.diff(ends, prepend=0)
        both = np.add.reduceat(with_own_words(chances(tokens, starts), tokens, ends), starts, axis=1)
        total_score = _log10_sum(*both) - math.log10(2)
        return pa.table(
            {
                "key": texts.column("key"),
                "held_out": pc.invert(texts.column("train")),
                "n_tokens": ends - starts,
                "n_known": np.add.reduceat(seen[tokens].astype(np.int64), starts),
                "train_tokens": np.full(len(ends), total),
                "base_score": np.add.reduceat(base[tokens], starts),
                "score": total_score,
                "bits_per_byte": -total_score / math.log10(2) / (texts.column("n_bytes").to_numpy() + 1),
            }
        )

    fields = "held_out: boolean, n_tokens: bigint, n_known: bigint, train_tokens: bigint, base_score: double, score: double, bits_per_byte: double"
    schema = T.StructType([rows.schema["key"], *T._parse_datatype_string(fields).fields])

    def turn(i: int) -> DataFrame:
        mine = F.pmod(F.shiftright("block", 32) + F.col("block").bitwiseAND(2**32 - 1), F.lit(TURNS)) == i
        runs = blocks.filter(mine).select("block", "kind", "run")
        found = runs.groupBy("block").cogroup(scored.filter(mine).groupBy("block")).applyInArrow(score, schema)
        found = keep(found, "scored_texts")
        drop_shuffles(found.sparkSession)
        return found

    return reduce(DataFrame.unionByName, map(turn, range(TURNS)))

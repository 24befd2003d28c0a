"""Conversation prefix trie: which conversations begin alike, and what it saves to process shared turns once.

Every turn becomes a fingerprint of its role, text and place, and a prefix the exclusive-or of its turns'
fingerprints (128 bits), so texts never leave the scan. Each task inserts its conversations, a batch at a time, into
a compacted trie (`prefix_trie`) and expands the trie's edges to one row per prefix. These rows are added up over
all tasks. However many conversations begin alike, a task sends one row for each prefix that they share.

Sums over subtrees need no walk through the tree either: every node is counted by its smallest member alone, which
turns them into sums over a node's members (see `_values`), so the same trie adds them up in a second pass.

Turns come in order of their number, null first; equal numbers by role, then text (by fingerprint if texts share
their first HEAD characters). Null roles and texts count as empty. Rows without a conversation id are left out.
Repeated rows are turns of their own. Long conversations are cut into segments that tasks handle separately.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.batches import staged, temporary_tables
from clinicflow.llm.prefix_trie import Path, PrefixTrie

HEAD = 100
# Turns of one conversation that are kept in one row.
SEGMENT = 1024
# Turns after which a task passes its trie on and begins another: bounds its memory.
TRIE_TURNS = 300_000
# Ids of one row on the way to a node's digest.
LISTED_IDS = 1_000

_TALLY = (
    "k1 bigint, k2 bigint, p1 bigint, p2 bigint, depth bigint, above bigint, n_bytes bigint, "
    "owner bigint, first bigint, second bigint"
)


Keep = Callable[[DataFrame, str], DataFrame]


def _paths(turns: DataFrame, keep: Keep) -> DataFrame:
    """(owner, start, s1, s2, above, x1, x2, n_bytes, turns) per segment of a conversation, written once.

    `start` turns with `above` bytes and the fingerprint (s1, s2) come before the segment.
    """
    counted = turns.groupBy("owner", "part").count()
    order = Window.partitionBy("owner").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counted.withColumn("earlier", F.sum("count").over(order)).filter("earlier > 0").drop("count")
    place = Window.partitionBy("owner", "part").orderBy(F.asc_nulls_first("turn"), "role", "head", "a", "b")
    segments = keep(
        turns.withColumn("place", F.row_number().over(place))
        .join(earlier, ["owner", "part"], "left")
        .withColumn("depth", F.col("place") + F.coalesce("earlier", F.lit(0)))
        .select(
            "owner",
            F.floor((F.col("depth") - 1) / SEGMENT).alias("segment"),
            F.struct(
                "depth",
                F.xxhash64("depth", "a", "b").alias("z1"),
                F.xxhash64("b", "depth", "a").alias("z2"),
                "n_bytes",
            ).alias("turn"),
        )
        .groupBy("owner", "segment")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.bit_xor("turn.z1").alias("x1"),
            F.bit_xor("turn.z2").alias("x2"),
            F.sum("turn.n_bytes").alias("n_bytes"),
        ),
        "conversation_segments",
    )
    later = segments.filter("segment > 0").select("owner").distinct()
    if later.isEmpty():
        zero = F.lit(0).cast("bigint")
        before = segments.select("*", *[zero.alias(c) for c in ("s1", "s2", "above")])
    else:
        so_far = Window.partitionBy("owner").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
        starts = segments.select("owner", "segment", "x1", "x2", "n_bytes").join(later, "owner", "left_semi")
        starts = starts.select(
            "owner",
            "segment",
            F.bit_xor("x1").over(so_far).alias("s1"),
            F.bit_xor("x2").over(so_far).alias("s2"),
            F.sum("n_bytes").over(so_far).alias("above"),
        )
        before = segments.join(starts, ["owner", "segment"], "left").fillna(0, ["s1", "s2", "above"])
    return before.withColumn("start", F.col("segment") * SEGMENT)


def _batch_paths(batch: pa.RecordBatch) -> Iterator[Path]:
    """The segments of a batch with the fingerprints of all their prefixes."""
    column = batch.column("turns")
    offsets = column.offsets.to_numpy().astype(np.int64)
    turns = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets -= offsets[0]
    # One more place before each segment, for what comes before it.
    firsts = offsets[:-1] + np.arange(len(column))
    own = np.ones(len(turns) + len(column), bool)
    own[firsts] = False

    def running(field: str, start: str, add: np.ufunc, take: np.ufunc) -> list[int]:
        values = np.zeros(len(own), np.int64)
        values[own] = turns.field(field).to_numpy()
        values[firsts] = batch.column(start).to_numpy()
        sums = add.accumulate(values)
        ahead = np.where(firsts > 0, sums[firsts - 1], 0)
        return take(sums, np.repeat(ahead, np.diff(offsets) + 1)).tolist()

    k1 = running("z1", "s1", np.bitwise_xor, np.bitwise_xor)
    k2 = running("z2", "s2", np.bitwise_xor, np.bitwise_xor)
    keys, sizes = list(zip(k1, k2)), running("n_bytes", "above", np.add, np.subtract)
    starts = batch.column("start").to_pylist()
    for first, start, length in zip(firsts.tolist(), starts, np.diff(offsets).tolist()):
        yield Path(keys, sizes, first, start, start + length)


def _expanded(trie: PrefixTrie) -> Iterator[pa.RecordBatch]:
    """A row for every depth of every node."""
    names = [c.split()[0] for c in _TALLY.split(", ")]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    for node in trie.totals():
        path = node.path
        for depth in range(node.top + 1, node.end + 1):
            at = path.shift + depth
            above = path.sizes[at - 1]
            own = path.sizes[at] - above
            rows.append((*path.keys[at], *path.keys[at - 1], depth, above, own, node.owner, node.first, node.second))
        if len(rows) >= 50_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _tally(paths: DataFrame) -> DataFrame:
    """The smallest owner and the sums of `first` and `second` over the conversations that share a prefix.

    One row per prefix and task; the caller adds them up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = PrefixTrie(), 0
        for batch in batches:
            # Copies go into the trie together.
            members: dict = {}
            values = zip(*[batch.column(c).to_pylist() for c in ("owner", "first", "second")])
            for path, (owner, first, second) in zip(_batch_paths(batch), values):
                _, *sums = members.get(path.key(path.end), (path, owner, 0, 0))
                members[path.key(path.end)] = (path, min(sums[0], owner), sums[1] + first, sums[2] + second)
            for path, owner, first, second in members.values():
                trie.insert(path, owner, first, second)
            held += len(batch.column("turns").values)
            if held >= TRIE_TURNS:
                yield from _expanded(trie)
                trie, held = PrefixTrie(), 0
        yield from _expanded(trie)

    columns = ("owner", "start", "s1", "s2", "above", "turns", "first", "second")
    return paths.select(*columns).mapInArrow(run, _TALLY)


def _values(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: what a node sums over its members to get its subtree's totals.

    A node saves (members - 1) times its bytes. Over a subtree that is the bytes of all members from the node's
    depth on, less each distinct node's bytes once. Every node's bytes are taken off at its smallest member
    (`first`), and every childless node is counted there (`second`).
    """
    led = nodes.groupBy("owner").agg(
        F.sum("n_bytes").alias("led_bytes"), F.max(F.col("n_children").isNull().cast("bigint")).alias("second")
    )
    return conversations.join(led, "owner", "left").select(
        "owner",
        (F.col("n_bytes") - F.coalesce("led_bytes", F.lit(0))).alias("first"),
        F.coalesce("second", F.lit(0)).cast("bigint").alias("second"),
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): a digest of the ids that belong to a key, in order.

    Ids are put in order over all tasks first and joined into texts of LISTED_IDS, so that the one task that
    makes a digest reads few rows, one after another.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2, owners = (batch.column(c).to_numpy() for c in ("k1", "k2", "owner"))
            new = np.flatnonzero((k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])) + 1
            bounds = [0, *new.tolist(), len(owners)]
            cuts = [c for a, b in zip(bounds, bounds[1:]) for c in range(a, b, LISTED_IDS)]
            ids = [str(i) for i in owners.tolist()]
            texts = [",".join(ids[a:b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(k1[cuts]), pa.array(k2[cuts]), pa.array(owners[cuts]), pa.array(texts)],
                names=["k1", "k2", "owner", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hashed = None, hashlib.sha256()
        done: list[tuple] = []
        for batch in batches:
            for k1, k2, ids in zip(*[batch.column(c).to_pylist() for c in ("k1", "k2", "ids")]):
                if (k1, k2) == key:
                    hashed.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, hashed.hexdigest()))
                key, hashed = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["k1", "k2", "ends_sha256"])
                done = []
        if key is not None:
            last = [pa.array([v]) for v in (*key, hashed.hexdigest())]
            yield pa.RecordBatch.from_arrays(last, names=["k1", "k2", "ends_sha256"])

    listed = (
        ends.repartitionByRange("k1", "k2", "owner")
        .sortWithinPartitions("k1", "k2", "owner")
        .mapInArrow(join_ids, "k1 bigint, k2 bigint, owner bigint, ids string")
    )
    return (
        listed.repartition("k1", "k2")
        .sortWithinPartitions("k1", "k2", "owner")
        .mapInArrow(digest, "k1 bigint, k2 bigint, ends_sha256 string")
    )


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct prefix of conversations, the empty one (depth 0) included.

    A prefix is known by its smallest member: conv_id and depth. Columns: conv_id, depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless prefixes below, itself included), saved_tokens (bytes that needn't be
    processed again below, if shared turns are processed once), ends_sha256 (digest of the ids of conversations that
    end here, in order and comma-joined).

    `conversations` may list further ids, of conversations without turns. Without any id there are no rows.
    """
    said, who = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("owner"),
        F.coalesce(F.floor(F.col(turn) / SEGMENT), F.lit(-(2**62))).cast("bigint").alias("part"),
        F.col(turn).alias("turn"),
        who.alias("role"),
        F.substring(said, 1, HEAD).alias("head"),
        F.xxhash64(who, said).alias("a"),
        F.xxhash64(F.lit(1), said, who).alias("b"),
        F.octet_length(said).cast("bigint").alias("n_bytes"),
    )
    with temporary_tables() as keep:
        return staged(_tree(rows, conversations, key, keep), "conversation_tree")


def _tree(turns: DataFrame, conversations: DataFrame | None, key: str, keep: Keep) -> DataFrame:
    once, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    paths = _paths(turns, keep)
    found = _tally(paths.select("*", once.alias("first"), none.alias("second")))
    prefixes = keep(
        found.groupBy("k1", "k2").agg(
            *[F.min(c).alias(c) for c in ("p1", "p2", "depth", "above", "n_bytes", "owner")],
            F.sum("first").alias("n_convs"),
        ),
        "conversation_prefixes",
    )
    children = prefixes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = keep(prefixes.join(children, ["k1", "k2"], "left"), "conversation_nodes")

    whole = keep(
        paths.groupBy("owner").agg(
            F.bit_xor("x1").alias("k1"), F.bit_xor("x2").alias("k2"), F.sum("n_bytes").alias("n_bytes")
        ),
        "conversation_ends",
    )
    ends = whole.select("k1", "k2", "owner")
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("bigint").alias("owner")).filter("owner IS NOT NULL").distinct()
        ends = ends.unionByName(ids.join(whole, "owner", "left_anti").select(none.alias("k1"), none.alias("k2"), "owner"))
    ends = keep(ends, "conversation_members")

    totals = (
        _tally(paths.join(_values(nodes, whole), "owner"))
        .groupBy("k1", "k2")
        .agg(F.sum("first").alias("first"), F.sum("second").alias("n_leaves"))
    )
    led = nodes.groupBy("owner").agg(F.min("above").alias("led_above"))
    saved = F.col("first") - (F.col("n_convs") - 1) * F.col("above") - F.col("led_above")
    columns = ("k1", "k2", "p1", "p2", "owner", "depth", "n_convs", "n_children", "n_leaves", "saved")
    below = nodes.join(totals, ["k1", "k2"]).join(led, "owner").withColumn("saved", saved)
    below = keep(below.select(*columns), "conversation_subtrees")

    # The root has all conversations for members, and its children's subtrees below it.
    unknown = F.lit(None).cast("bigint")
    root = (
        ends.select("owner", once.alias("n_convs"), *[unknown.alias(c) for c in ("n_children", "n_leaves", "saved")])
        .unionByName(
            below.filter("depth = 1").select(
                unknown.alias("owner"), none.alias("n_convs"), once.alias("n_children"), "n_leaves", "saved"
            )
        )
        .agg(F.min("owner").alias("owner"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
        .filter("owner IS NOT NULL")
        .withColumn("n_leaves", F.coalesce("n_leaves", once))
        .select(*[F.col(c) if c in ("owner", *columns[6:]) else (unknown if c in ("p1", "p2") else none).alias(c) for c in columns])
    )
    tree = below.unionByName(root)
    parents = tree.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("owner").alias("parent"))
    return (
        tree.join(parents, ["p1", "p2"], "left")
        .join(_id_digests(ends), ["k1", "k2"], "left")
        .select(
            F.col("owner").alias(key),
            "depth",
            F.col("parent").alias(f"parent_{key}"),
            "n_convs",
            F.coalesce("n_children", none).alias("n_children"),
            "n_leaves",
            F.coalesce("saved", none).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )

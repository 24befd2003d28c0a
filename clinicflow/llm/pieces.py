"""SentencePiece encoding and decoding with the n best segmentations.

A text's pieces form a lattice: every stretch of characters that is a piece is an edge with the piece's score. A
forward pass finds the best score of reaching each position. These scores are exact estimates for an A* search
that runs backward from the end, so segmentations come out best first and no other path is followed further than
needed. Pieces don't cross the start of a word, so a text's lattice is a chain of the words' lattices. The forward
pass runs once over the distinct words of many texts; it also tells how much each word's second best choice loses.
So the n best segmentations of a whole text need the backward search in only the n - 1 words that lose least.

A unigram model's scores are log-probabilities and are used as they stand. A byte-pair model holds only the order in
which its pieces were merged; as frequent pieces are merged first, that order gives their log-probabilities by Zipf's
law (see `log_probabilities`). Characters that no piece holds cost more than any piece and are written as byte pieces. Null texts count as empty; an empty text has no pieces.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heappop, heappush, nsmallest
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import map_slices

SPACE = "▁"
UNKNOWN_COST = 10.0
# Longer words take the pass over one word.
LONG_WORD = 60
# The shift of Zipf's law: among the first pieces, the frequency falls more slowly than with the rank.
RANK_SHIFT = 1000.0
_STEP = np.uint64(0x9E3779B97F4A7C15)

Segmentation = tuple[float, tuple[int, ...]]


def log_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """The pieces' log-probabilities from the scores of a model file.

    Whole numbers that are never above zero are merge ranks: the frequency of the piece of rank r is taken to be in
    proportion to 1 / (r + RANK_SHIFT). All scores become multiples of 2^-20, so that sums don't depend on the order of pieces.
    """
    if all(score <= 0 and score == int(score) for score in scores.values()):
        total = log(sum(1 / (RANK_SHIFT - score) for score in scores.values()) or 1)
        scores = {piece: -log(RANK_SHIFT - score) - total for piece, score in scores.items()}
    return {piece: round(score * 2**20) / 2**20 for piece, score in scores.items()}


class PieceModel:
    """The pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str, best: int = 2):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.best = best
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.texts = {i: model.id_to_piece(i) for i in ids if i not in special}
        self.ids = {piece: (i,) for i, piece in self.texts.items()}
        self.scores = log_probabilities({piece: model.get_score(i) for i, piece in self.texts.items()})
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_COST
        self.unknown_id = model.unk_id()
        self.longest = max(map(len, self.scores), default=1)
        self.values = {i: b for b, i in self.bytes.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("pieces of this model cross the start of a word")
        self._index()

    def _index(self) -> None:
        """Pieces by a hash that grows with each character, for the pass over many words at once."""
        hashes = {}
        for piece in self.ids:
            value = 0
            for c in piece:
                value = (value * int(_STEP) + ord(c) + 1) % 2**64
            hashes[value] = piece
        if len(hashes) < len(self.ids):
            raise ValueError("two pieces have one hash")
        self.hashes = np.array([*sorted(hashes), 2**64 - 1], np.uint64)
        pieces = [hashes[int(h)] for h in self.hashes[:-1]]
        self.hash_ids = np.array([self.ids[p][0] for p in pieces])
        self.hash_scores = np.array([self.scores[p] for p in pieces])
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes[:-1] >> np.uint64(44)] = True
        self.byte_ids = np.array([self.bytes.get(b, self.unknown_id) for b in range(128)] + [-1])

    def segment(self, word: str) -> list[Segmentation]:
        """The best segmentations of one word, (score, ids), best first; equal scores by ids found first."""
        scores, size, n = self.scores.get, len(word), self.best
        longest, unknown, nothing = self.longest, self.unknown, -inf
        # For each position, its n best ways in: (best score of getting there that way, start of the last piece).
        reach, into = [0.0], [[]]
        for end in range(1, size + 1):
            ways, least = [], nothing
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                score = scores(word[start:end])
                if score is None:
                    if start + 1 < end:
                        continue
                    score = unknown
                score += reach[start]
                if score > least:
                    ways.append((score, start))
                    if len(ways) >= n:
                        ways.sort(reverse=True)
                        del ways[n:]
                        least = ways[-1][0]
            if len(ways) < n:
                ways.sort(reverse=True)
            into.append(ways)
            reach.append(ways[0][0])
        segmentations: list[Segmentation] = []
        # Each open path stands for the best way to complete it; the paths in the queue have nothing in common.
        queue: list = [(-reach[size], 0, 0.0, size, ())]
        pushed = 0
        while queue and len(segmentations) < n:
            cost, _, after, at, path = heappop(queue)
            while at:
                ways = into[at]
                for total, start in ways[1:]:
                    pushed += 1
                    rest = after + total - reach[start]
                    heappush(queue, (-total - after, pushed, rest, start, (word[start:at], path)))
                total, start = ways[0]  # costs the same as the path so far, so it comes next
                after += total - reach[start]
                path = (word[start:at], path)
                at = start
            ids: list[int] = []
            while path:
                piece, path = path
                ids += self.ids.get(piece) or self._byte_ids(piece)
            segmentations.append((-cost, tuple(ids)))
        return segmentations

    def _byte_ids(self, character: str) -> list[int]:
        if not self.bytes:
            return [self.unknown_id]
        return [self.bytes[b] for b in character.encode()]

    def forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The forward pass over many words at once.

        Gives all words' best pieces one after another, and per word the number of pieces, their score, and how
        much the second best segmentation loses.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        score, loss = np.zeros(len(words)), np.full(len(words), inf)
        order, pieces, counts = [], [], []
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            alone = same
            if length <= LONG_WORD:
                text = "".join([words[i] for i in same]).encode("utf-32-le")
                codes = np.frombuffer(text, np.uint32).reshape(-1, length).T.astype(np.uint64)
                found, score[same], loss[same], whole = self._forward_same_length(codes)
                order.append(same[whole])
                found = found[whole]
                pieces.append(found[found >= 0])
                counts.append((found >= 0).sum(axis=1))
                alone = same[~whole]
            for i in alone:
                ways = self.segment(words[i])
                score[i], loss[i] = ways[0][0], ways[0][0] - ways[1][0] if ways[1:] else inf
                order.append([i])
                pieces.append(ways[0][1])
                counts.append([len(ways[0][1])])
        return *_in_order(*map(np.concatenate, (order, pieces, counts))), score, loss

    def _forward_same_length(self, codes: np.ndarray):
        """The same for words of one length, as columns of code points.

        Gives a row of pieces for each word, padded with -1, and which words hold no character that takes
        several bytes to write.
        """
        length, n = codes.shape
        reach, gap = np.zeros((length + 1, n)), np.full((length + 1, n), inf)
        size, piece = np.zeros((length + 1, n), np.int64), np.zeros((length + 1, n), np.int64)
        hashes: list[np.ndarray] = []
        for end in range(1, length + 1):
            code = codes[end - 1] + np.uint64(1)
            hashes = [code, *(h * _STEP + code for h in hashes[: self.longest - 1])]
            best, second = np.full(n, -inf), np.full(n, -inf)
            for taken, h in enumerate(hashes, 1):
                maybe = np.flatnonzero(self.seen[h >> np.uint64(44)])
                at = np.searchsorted(self.hashes, h[maybe])
                known = self.hashes[at] == h[maybe]
                total, ids = np.full(n, -inf), np.full(n, -1)
                total[maybe[known]] = self.hash_scores[at[known]]
                ids[maybe[known]] = self.hash_ids[at[known]]
                if taken == 1:
                    missing = ids < 0
                    total[missing] = self.unknown
                    ids[missing] = self.byte_ids[np.minimum(codes[end - 1][missing], 128).astype(np.int64)]
                total += reach[end - taken]
                better = total > best
                second = np.where(better, best, np.maximum(second, total))
                best = np.where(better, total, best)
                size[end][better], piece[end][better] = taken, ids[better]
            reach[end], gap[end] = best, best - second
        at, loss, columns = np.full(n, length), np.full(n, inf), np.arange(n)
        whole, found = np.ones(n, bool), []
        while at.any():
            ids = np.where(at > 0, piece[at, columns], -1)
            whole &= (at == 0) | (ids >= 0)
            loss = np.minimum(loss, gap[at, columns])
            found.append(ids)
            at = at - size[at, columns]
        return np.stack(found[::-1], axis=1), reach[length], loss, whole

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[float], list[list[dict]]]:
        """Per text: the end of its ids among all ids, which come first; the score; the next best segmentations.

        Those are changes to the best one: at which piece, how many pieces go, and the ids that stand there
        instead; `loss` is what they take from the score.
        """
        index: dict[str, int] = {}
        number, ends = [], []
        for text in texts:
            if text:
                text = text.replace(" ", SPACE)
                if SPACE * 2 in text or text[0] == SPACE:
                    words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text)
                else:
                    words = [SPACE + w for w in text.split(SPACE)]
                number += [index.setdefault(w, len(index)) for w in words]
            ends.append(len(number))
        words = list(index)
        if not words:
            return np.empty(0, np.int64), np.zeros(len(texts), np.int64), [0.0] * len(texts), [[] for _ in texts]
        pieces, counts, score, loss = self.forward(words)
        tokens = np.array(number)
        sizes = counts[tokens]
        piece_ends = np.cumsum(sizes)
        starts = np.cumsum(counts) - counts
        ids = pieces[np.repeat(starts[tokens] - (piece_ends - sizes), sizes) + np.arange(piece_ends[-1])]
        scores, others, begin = [], [], 0
        for end in ends:
            mine = tokens[begin:end]
            scores.append(float(score[mine].sum()))
            others.append(self._others(words, mine, loss[mine], sizes[begin:end]))
            begin = end
        return ids, np.concatenate([[0], piece_ends])[ends], scores, others

    def _others(self, words: list[str], mine: np.ndarray, loss: np.ndarray, sizes: np.ndarray) -> list[dict]:
        """The second to n-th best of a text: sums over the words that lose least by another choice."""
        n = self.best
        if n == 1 or not len(mine):
            return []
        least = [int(loss.argmin())] if n == 2 else np.argsort(loss, kind="stable")[: n - 1].tolist()
        ranked: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        ways = {i: self.segment(words[mine[i]]) for i in least}
        for i in least:
            choices = [(ways[i][0][0] - score, k) for k, (score, _) in enumerate(ways[i])]
            options = [(a + b, (*picks, (i, k)) if k else picks) for a, picks in ranked for b, k in choices]
            ranked = nsmallest(n, options)

        def change(i: int, k: int) -> dict:
            return {"at": int(sizes[:i].sum()), "replaced": int(sizes[i]), "ids": ways[i][k][1]}

        return [{"loss": loss, "changes": [change(*pick) for pick in sorted(picks)]} for loss, picks in ranked[1:]]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; the exact inverse of `encode`."""
        texts = self.texts
        try:
            text = "".join([texts[i] for i in ids])
        except KeyError:
            text = b"".join(
                texts[i].encode() if i in texts else bytes([self.values[i]]) if i in self.values else b" ?" for i in ids
            ).decode(errors="replace")
        return text.replace(SPACE, " ")[1:]


@cache
def load_model(path: str, best: int) -> PieceModel:
    """The model, read once in each worker process."""
    return PieceModel(path, best)


ALTERNATIVES = "array<struct<loss:double,changes:array<struct<at:int,replaced:int,ids:array<int>>>>>"


def encode_pieces(
    documents: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", best: int = 2
) -> DataFrame:
    """Per row of `documents`: key, ids, score, alternatives (the next best segmentations), exact.

    exact: decoding the ids gives the text back. It is false only for texts that hold the piece model's own
    sign for a space. `model_path` must be readable on every executor.
    """

    def prepare():
        model = load_model(model_path, best)

        def make(batch: pa.RecordBatch) -> dict:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, ends, scores, others = model.encode(texts)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            exact = [model.decode(ids[a:b].tolist()) == t for a, b, t in zip(offsets, offsets[1:], texts)]
            return {
                "key": batch.column("key"),
                "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
                "score": scores,
                "alternatives": others,
                "exact": exact,
            }

        return make

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fields = T._parse_datatype_string(f"ids: array<int>, score: double, alternatives: {ALTERNATIVES}, exact: boolean")
    schema = T.StructType([*rows.select("key").schema.fields, *fields.fields])
    out = map_slices(rows, "text", schema, prepare)
    return out.select(F.col("key").alias(key), F.size("ids").alias("n_pieces"), "ids", "score", "alternatives", "exact")


def _in_order(order: np.ndarray, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of pieces that stand in the order of words `order`, brought into the words' own order."""
    starts = np.cumsum(counts) - counts
    back = np.argsort(order)
    sizes = counts[back]
    ends = np.cumsum(sizes)
    return pieces[np.repeat(starts[back] - (ends - sizes), sizes) + np.arange(ends[-1])], sizes


def decode_pieces(encoded: DataFrame, model_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row: key and text, from the ids that `encode_pieces` made; null ids give an empty text."""

    def decode(batches):
        model = load_model(model_path, 1)
        for batch in batches:
            texts = [model.decode(i or []) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=["key", "text"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, rows.select("key").schema.add("text", "string")).withColumnRenamed("key", key)

"""Probabilistic record linkage: which records are probably one person, although some of them were mistyped.

Records are compared where they share enough: the first name and birth date, the whole name and birth year, or the
e-mail address and first name. A comparison gives each field a level: equal, close, different, or unknown if a value
is missing. How much each level counts is learnt without known pairs. How often it occurs between different people is
seen in pairs taken at random; how often within one person, and how many such pairs there are, expectation-maximisation
finds in the compared pairs. It works on the number of pairs for each combination of levels, a few hundred at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EQUAL, CLOSE, DIFFERENT, UNKNOWN = 0, 1, 2, 3
FIELDS = ("first", "last", "born", "gender", "phone", "email")
CLOSE_EDITS = 2
CLOSE_DAYS = 31
ROUNDS = 200
# About how many pairs are taken at random.
RANDOM_PAIRS = 1_000_000


def _text(column: str) -> Column:
    return F.lower(F.trim(column))


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = F.lit(False)
    if field in ("first", "last"):
        close = F.levenshtein(a, b, CLOSE_EDITS) >= 0
    elif field == "born":
        # Some days off, or the same digits in another order, such as day and month exchanged.
        digits = [F.sort_array(F.split(F.date_format(d, "yyyyMMdd"), "")) for d in (a, b)]
        close = (F.abs(F.datediff(a, b)) <= CLOSE_DAYS) | (digits[0] == digits[1])
    return (
        F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT).alias(field)
    )


def _people(records: DataFrame, key: str) -> DataFrame:
    return records.select(
        F.col(key).alias("id"),
        _text("firstname").alias("first"),
        _text("lastname").alias("last"),
        F.col("dateofbirth").alias("born"),
        _text("gender").alias("gender"),
        F.regexp_replace("phone", r"\D", "").alias("phone"),
        _text("email").alias("email"),
    )


def compared_pairs(records: DataFrame, key: str) -> DataFrame:
    """(RecordA, RecordB, a level for each of FIELDS) for pairs that share enough; each pair once."""
    a, b = (_people(records, key).alias(side) for side in "ab")

    def same(*values: str) -> Column:
        return F.expr(" AND ".join(f"{v.format('a')} = {v.format('b')}" for v in values))

    blocks = [same("{0}.first", "{0}.born"), same("{0}.first", "{0}.last", "year({0}.born)"), same("{0}.first", "{0}.email")]
    found = None
    for i, block in enumerate(blocks):
        new = block & (F.col("a.id") < F.col("b.id"))
        for earlier in blocks[:i]:
            new = new & ~F.coalesce(earlier, F.lit(False))
        pairs = a.join(b, new).select(F.col("a.id").alias("RecordA"), F.col("b.id").alias("RecordB"), *map(_level, FIELDS))
        found = pairs if found is None else found.unionByName(pairs)
    return found


def random_pairs(records: DataFrame, key: str, count: int) -> DataFrame:
    """The levels of about RANDOM_PAIRS pairs of the `count` records (of all, if there are fewer), taken by hash."""
    places = max(count * count // RANDOM_PAIRS, 1)
    a, b = (
        _people(records, key).withColumn("place", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(places))).alias(side)
        for seed, side in enumerate("ab")
    )
    met = (F.col("a.place") == F.col("b.place")) & (F.col("a.id") != F.col("b.id"))
    return a.join(b, met).select(*map(_level, FIELDS))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every combination of levels, and how many pairs have it."""
    seen = pairs.groupBy(*FIELDS).count().collect()
    return np.array([r[:-1] for r in seen], int).reshape(-1, len(FIELDS)), np.array([r[-1] for r in seen], float)


def _shares(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each field has each known level."""
    seen = np.einsum("pfl,p->fl", patterns[:, :, None] == np.arange(UNKNOWN), counts) + 0.5
    return seen / seen.sum(axis=1, keepdims=True)


def learn_weights(
    compared: tuple[np.ndarray, np.ndarray], chance: tuple[np.ndarray, np.ndarray], all_pairs: float
) -> tuple[float, np.ndarray]:
    """(prior, weights): log odds that any two records match, and what each field's level adds to them.

    `compared` and `chance` are the patterns of compared and of random pairs; `all_pairs` is how many pairs there are.
    """
    patterns, counts = compared
    other = np.log(_shares(*chance))
    match = np.log(np.tile([0.9, 0.08, 0.02], (len(FIELDS), 1)))
    hit = patterns[:, :, None] == np.arange(UNKNOWN)  # unknown levels say nothing
    share = min(0.5, counts.sum() / all_pairs / 2)
    for _ in range(ROUNDS):
        prior = np.log(share / (1 - share))
        belief = 1 / (1 + np.exp(-(prior + np.einsum("pfl,fl->p", hit, match - other))))
        # Pairs that share too little to be compared don't match.
        share = float(np.clip(belief @ counts / all_pairs, 1e-15, 0.5))
        match = np.log(_shares(patterns, belief * counts))
    return float(np.log(share / (1 - share))), match - other


def probable_duplicates(records: DataFrame, key: str, threshold: float = 0.5) -> DataFrame:
    """(RecordA, RecordB, MatchProbability) for pairs of records that are one person with more than `threshold`.

    `records` has firstname, lastname, dateofbirth, gender, phone and email besides its `key`.
    """
    pairs = compared_pairs(records, key)
    compared, count = _patterns(pairs), records.count()
    if not len(compared[0]):
        return pairs.select("RecordA", "RecordB", F.lit(1.0).alias("MatchProbability"))
    chance = _patterns(random_pairs(records, key, count))
    prior, weights = learn_weights(compared, chance, count * (count - 1) / 2)
    odds = F.lit(prior)
    for field, levels in zip(FIELDS, weights.tolist()):
        odds = odds + F.array(*map(F.lit, [*levels, 0.0]))[F.col(field)]
    return pairs.select("RecordA", "RecordB", (1 / (1 + F.exp(-odds))).alias("MatchProbability")).filter(
        F.col("MatchProbability") > threshold
    )

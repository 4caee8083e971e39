"""Train and test splits, and the corrections for a rare positive label."""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, when

from cartscore.functions.chance import RANDOM_HASH_BITS, random_hash, poisson, uniform
from cartscore.functions.columns import named
from cartscore.operators.skew import COPIES_COL, explode_copies
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY

SEED = 42
TEST_FRACTION = 0.2

# Each scan in the search for a split narrows the lottery numbers by this many bits.
_BITS_PER_SCAN = 10


class LabelCounts(NamedTuple):
    """The number of rows with label 0 and with label 1."""

    negatives: int
    positives: int

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def pos_weight(self) -> int:
        """The whole number of negatives per positive: the weight that balances the labels."""
        return self.negatives // max(self.positives, 1)

    def draw_rates(self, pos_weight: int) -> tuple[float, float]:
        """How often a negative and a positive are drawn, on average, in as many draws as rows."""
        all_weights = self.negatives + self.positives * pos_weight
        per_weight = self.rows / all_weights if all_weights else 0.0
        return per_weight, per_weight * pos_weight


def class_imbalance(profiles: DataFrame) -> DataFrame:
    """One row with the size of both classes, their ratio and the weight that corrects it."""
    counts = named(
        positives=f"count_if({LABEL_COL} = 1)", negatives=f"count_if({LABEL_COL} = 0)"
    )
    return profiles.agg(*counts).selectExpr(
        "*",
        "negatives / greatest(positives, 1) AS ratio",
        "negatives DIV greatest(positives, 1) AS pos_weight",
    )


def count_labels(profiles: DataFrame) -> LabelCounts:
    """Count both labels now."""
    counts = class_imbalance(profiles).first()
    return LabelCounts(counts.negatives, counts.positives)


def class_weight(pos_weight: int) -> str:
    """The SQL expression for a row's weight in the loss."""
    return f"if({LABEL_COL} = 1, {pos_weight}D, 1D)"


def with_class_weights(profiles: DataFrame, counts: LabelCounts) -> DataFrame:
    """Add each row's `weight`, and its `draw_probability` in one weighted draw."""
    all_weights = counts.negatives + counts.positives * counts.pos_weight
    weight = class_weight(counts.pos_weight)
    return profiles.selectExpr(
        "*",
        f"{weight} AS weight",
        f"{weight} / {max(all_weights, 1)} AS draw_probability",
    )


def with_bootstrap_counts(
    profiles: DataFrame, rates: tuple[float, float], seed: int = SEED
) -> DataFrame:
    """Add `copies`: how often a sample with replacement draws the row, at its label's mean rate.

    Each row decides that by itself (a Poisson bootstrap), so nothing is shuffled.
    """
    negative, positive = (poisson("_chance", rate) for rate in rates)
    return (
        profiles.withColumn("_chance", uniform(CUSTOMER_KEY, f"draw/{seed}"))
        .withColumn(COPIES_COL, when(col(LABEL_COL) == 1, positive).otherwise(negative))
        .drop("_chance")
    )


def weighted_resample(
    profiles: DataFrame, counts: LabelCounts, seed: int = SEED
) -> DataFrame:
    """A class-balanced sample about as large as the input: one row per draw, with its `copy_no`."""
    drawn = with_bootstrap_counts(profiles, counts.draw_rates(counts.pos_weight), seed)
    return explode_copies(drawn, CUSTOMER_KEY).withColumn(
        "copy_no", expr("int(copy_no)")
    )


def assign_hash_split(test_share: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """`train` or `test` by the id alone: shares are approximate, but nobody ever changes sides."""
    return _subset_name(uniform(CUSTOMER_KEY, f"holdout/{seed}") < test_share)


@dataclass(frozen=True)
class StratifiedSplit:
    """An exact split as a rule: a row is held out if its ticket is at most its label's last one."""

    seed: int
    counts: LabelCounts
    test_counts: LabelCounts
    last_tickets: dict[int, tuple[int, str]]

    @property
    def train_counts(self) -> LabelCounts:
        return LabelCounts(
            *(rows - test for rows, test in zip(self.counts, self.test_counts))
        )

    def is_test(self) -> Column:
        """Whether a row is held out."""
        number = _split_hash(self.seed)
        held_out = lit(False)
        for label, (last, person) in self.last_tickets.items():
            drawn = (number < last) | ((number == last) & (col(CUSTOMER_KEY) <= person))
            held_out |= (col(LABEL_COL) == label) & drawn
        return held_out

    def subset(self) -> Column:
        """`train` or `test`."""
        return _subset_name(self.is_test())


def compute_holdout_counts(
    counts: LabelCounts, test_share: float = TEST_FRACTION
) -> LabelCounts:
    """The test rows: their total is rounded up and shared between the labels in proportion."""
    total = math.ceil(counts.rows * Fraction(str(test_share)))
    positives = round(Fraction(total * counts.positives, max(counts.rows, 1)))
    return LabelCounts(total - positives, positives)


def stratified_split(
    profiles: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    most_rows: int = 10_000,
) -> StratifiedSplit:
    """Hold out an exact share of each label, without sorting or shuffling the profiles.

    Every profile holds a lottery ticket, and the lowest tickets of each label are held out. The
    last of them is found by counting tickets per range of numbers and narrowing to the range that
    contains it, until at most `most_rows` remain to be compared. Ten billion rows take three scans.
    """
    tickets = profiles.select(
        LABEL_COL, _split_hash(seed).alias("number"), CUSTOMER_KEY
    )
    shift = RANDOM_HASH_BITS - _BITS_PER_SCAN
    sizes = _count_hash_ranges(tickets, shift)
    counts = LabelCounts(sizes[0].total(), sizes[1].total())
    test_counts = compute_holdout_counts(counts, test_share)

    ranks = {label: rank for label, rank in enumerate(test_counts) if rank}
    while True:
        remaining, in_range = 0, lit(False)
        for label, rank in ranks.items():
            found, ranks[label] = _find_range_for_rank(sizes[label], rank)
            remaining += sizes[label][found]
            in_range |= expr(
                f"{LABEL_COL} = {label} AND shiftright(number, {shift}) = {found}"
            )
        tickets = tickets.filter(in_range)
        if remaining <= most_rows:
            break
        if shift == 0:
            raise ValueError(
                f"A stratified split needs each {CUSTOMER_KEY} to occur once."
            )
        shift = max(shift - _BITS_PER_SCAN, 0)
        sizes = _count_hash_ranges(tickets, shift)

    finalists = sorted(tickets.collect())
    last_tickets = {
        label: [ticket[1:] for ticket in finalists if ticket[LABEL_COL] == label][
            rank - 1
        ]
        for label, rank in ranks.items()
    }
    return StratifiedSplit(seed, counts, test_counts, last_tickets)


def _split_hash(seed: int) -> Column:
    return random_hash(CUSTOMER_KEY, f"split/{seed}")


def _subset_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _count_hash_ranges(tickets: DataFrame, shift: int) -> dict[int, Counter]:
    """For each label, its number of tickets in each range of 2**shift numbers."""
    rows = tickets.groupBy(LABEL_COL, shiftright("number", shift)).count().collect()
    return {
        label: Counter({start: size for found, start, size in rows if found == label})
        for label in (0, 1)
    }


def _find_range_for_rank(sizes: Counter, rank: int) -> tuple[int, int]:
    """The range that holds the ticket of a rank, and that ticket's rank inside the range."""
    for start in sorted(sizes):
        if rank <= sizes[start]:
            return start, rank
        rank -= sizes[start]
    raise ValueError("The profiles changed while they were being split.")

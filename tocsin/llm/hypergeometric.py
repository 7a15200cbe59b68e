"""Seeded sampling without replacement, implemented as Spark expressions.

Randomness comes from hashing a seed column, so results are deterministic across task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Truncate the support at this multiple of (stddev + 1) from the mean. The probability mass beyond
# that is negligible at double precision.
_MAX_STDDEVS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def total(counts: Column) -> Column:
    """Sum an array of longs."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def hypergeometric(
    n_good: Column, n_bad: Column, n_drawn: Column, seed: Column
) -> Column:
    """Sample the number of good items among ``n_drawn`` drawn from ``n_good + n_bad``.

    Uses weighted reservoir sampling in one pass over the possible counts, deriving each weight
    from the previous one. The cost grows with the square root of the number of items.
    """
    population = F.greatest((n_good + n_bad).cast("double"), F.lit(1.0))
    mean = n_drawn * (n_good / population)
    margin = _MAX_STDDEVS * (
        F.sqrt(mean * (n_bad / population) * (1 - n_drawn / population)) + 1
    )
    lower = F.greatest(F.lit(0), n_drawn - n_bad, F.floor(mean - margin))
    upper = F.least(n_good, n_drawn, F.ceil(mean + margin))

    def make_state(weight: Column, total_weight: Column, sample: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("passed"), sample.alias("kept")
        )

    def update_state(state: Column, count: Column) -> Column:
        total_weight = state.passed + state.weight
        uniform = F.shiftrightunsigned(F.xxhash64(seed, count), 11) / float(1 << 53)
        ratio = (
            (n_good - count)
            / (count + 1)
            * (n_drawn - count)
            / (n_bad - n_drawn + count + 1)
        )
        sample = F.when(uniform * total_weight < state.weight, count).otherwise(
            state.kept
        )
        return make_state(state.weight * ratio, total_weight, sample)

    initial = make_state(F.lit(1.0), F.lit(0.0), F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(lower, upper), initial, update_state, lambda state: state.kept
    )


def multivariate_hypergeometric(
    counts: Column, n_drawn: Column, seed: Column
) -> Column:
    """Sample how many of ``n_drawn`` items come from each category, given the category ``counts``.

    Categories are bisected until each group has only one, with one hypergeometric draw per split.
    """

    def make_group(group_counts: Column, sample_size: Column) -> Column:
        return F.struct(group_counts.alias("kinds"), sample_size.alias("drawn"))

    def split_group(group: Column, group_seed: Column) -> Column:
        middle = F.shiftright(F.size(group.kinds), 1)
        left = F.slice(group.kinds, 1, middle)
        right = F.slice(group.kinds, middle + 1, F.size(group.kinds))
        n_left = let(
            F.array(total(left), total(right)),
            lambda sizes: hypergeometric(sizes[0], sizes[1], group.drawn, group_seed),
        )
        halves = let(
            n_left,
            lambda n: F.array(make_group(left, n), make_group(right, group.drawn - n)),
        )
        return F.when(middle > 0, halves).otherwise(F.array(group))

    def split_groups(groups: Column, depth: Column) -> Column:
        return F.flatten(
            F.transform(
                groups, lambda group, i: split_group(group, F.xxhash64(seed, depth, i))
            )
        )

    depths = F.sequence(F.lit(0), F.floor(F.log2(F.size(counts))))
    initial = F.array(make_group(counts, n_drawn)).cast(
        "array<struct<kinds: array<long>, drawn: long>>"
    )
    return F.aggregate(depths, initial, split_groups, lambda groups: groups.drawn)

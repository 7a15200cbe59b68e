"""Watch rule matching that uses an equi-join to scale to any number of rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.schema import RULE_CONDITIONS, TOTAL_CASUALTIES


def match_rules(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per incident and matching rule, with the ``rule_id`` added.

    A rule requires equality on its non-null condition columns and at least ``min_casualties``.
    The columns that a rule tests are encoded as a bitmask (``_shape``) with at most sixteen values.
    Each incident is looked up once per bitmask in use, with the other columns blanked, instead of
    being compared with every rule. Also supports streaming incidents.
    """
    bits = {name: 1 << position for position, name in enumerate(RULE_CONDITIONS)}
    mask_sql = " + ".join(f"IF({name} IS NULL, 0, {bit})" for name, bit in bits.items())
    masked_cols = {
        f"_tested_{name}": F.expr(f"IF(_shape & {bit} = 0, '', {name})")
        for name, bit in bits.items()
    }
    join_keys = ["_shape", *masked_cols]
    with_mask = rules.withColumn("_shape", F.expr(mask_sql))
    minimums = with_mask.groupBy("_shape").agg(
        F.expr("min(nvl(min_casualties, double('-inf')))")
    )
    # Most incidents have too few casualties for any rule with a given bitmask, so skip that lookup.
    eligible = [
        F.when(F.col(TOTAL_CASUALTIES) >= minimum, mask)
        for mask, minimum in minimums.collect()
    ]
    masks = F.explode(F.array(*eligible).cast("array<int>"))
    candidates = incidents.withColumn("_shape", masks).filter("_shape IS NOT NULL")
    rule_lookup = with_mask.withColumns(masked_cols).select(
        *join_keys, "rule_id", "min_casualties"
    )
    return (
        lookup(candidates.withColumns(masked_cols), rule_lookup, join_keys)
        .filter("rule_id IS NOT NULL")
        .filter(f"min_casualties IS NULL OR {TOTAL_CASUALTIES} >= min_casualties")
        .drop(*join_keys, "min_casualties")
    )

"""Codegen and optimizer hints for evaluating expensive expressions efficiently.

Neither hint changes the result. The query plan tests fail if a Spark release stops honouring them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def isolate_codegen(expression: str) -> str:
    """Wrap an expression so that Spark generates a separate Java method for it.

    Whole-stage codegen compiles a stage into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, which makes scoring four times slower. Subexpression elimination moves an
    expression that occurs twice in a projection out of that method and evaluates it only once.
    """
    return f"greatest({expression}, {expression})"


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is computed once per row, however many downstream filters use it.

    Predicate pushdown inlines a column's full expression into each filter. Spark cannot push a
    filter below the generator that produces the column, so the value is passed through ``explode``.
    """
    computed_df = df.selectExpr("*", f"{expression} AS _unsettled")
    return computed_df.withColumn(name, F.expr("explode(array(_unsettled))")).drop(
        "_unsettled"
    )

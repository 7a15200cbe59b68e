"""Per-class SQL expressions whose size is bounded regardless of the number of classes.

Spark generates code for unrolled terms but interprets higher-order functions, so short loops are
unrolled. Unrolling long loops would be slower than interpreting them. Results are identical.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tocsin.functions.evaluation_hints import isolate_codegen, with_pushdown_barrier
from tocsin.functions.sql_text import double

WRITTEN_OUT = 32


def for_each_index(n: int, term_fn: Callable[[str], str]) -> str:
    """Return SQL for the array of ``term_fn(i)`` for ``i`` from 0 to ``n - 1``."""
    if n <= WRITTEN_OUT:
        return f"array({', '.join(isolate_codegen(term_fn(str(i))) for i in range(n))})"
    return f"transform(sequence(0, {n - 1}), _at -> {term_fn('_at')})"


def sum_over_indices(n: int, term_fn: Callable[[str], str]) -> str:
    """Return SQL for the sum of ``term_fn(i)`` for ``i`` from 0 to ``n - 1``, as a double."""
    if n <= WRITTEN_OUT:
        return isolate_codegen(" + ".join(["0D", *(term_fn(str(i)) for i in range(n))]))
    return (
        f"aggregate(sequence(0, {n - 1}), 0D, (_sum, _at) -> _sum + {term_fn('_at')})"
    )


def for_each_row(
    matrix: Sequence[Sequence[float]], term_fn: Callable[[Sequence[str]], str]
) -> str:
    """Return SQL for the array of ``term_fn(row)`` for each row of a constant matrix."""
    if len(matrix) <= WRITTEN_OUT:
        return for_each_index(
            len(matrix), lambda i: term_fn(list(map(double, matrix[int(i)])))
        )
    matrix_sql = f"from_json('{json.dumps(matrix)}', 'array<array<double>>')"
    elements = [f"_row[{j}]" for j in range(len(matrix[0]))]
    return f"transform({matrix_sql}, _row -> {term_fn(elements)})"


def with_loop_invariant(df: DataFrame, name: str, expression: str, n: int) -> DataFrame:
    """Add a column shared by ``n`` terms, preventing Spark from inlining it into their loop."""
    if n <= WRITTEN_OUT:
        return df.selectExpr("*", f"{expression} AS {name}")
    return with_pushdown_barrier(df, name, expression)

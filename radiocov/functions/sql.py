"""General helpers for composing SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword, for ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all input values are null."""
    return named_exprs(**{column: f"sum({column})" for column in columns})


def literal(value: str | int | float | date | datetime) -> str:
    """Format a Python value as a SQL literal. Floats map to DOUBLE, datetimes to TIMESTAMP_NTZ."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def is_in(expression: str, values: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate over constants, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def record(**fields: str) -> str:
    """Build a struct. Structs compare field by field, so they work as tie-breaking sort keys."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def once(expression: str) -> str:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a projected expression into the filters and lambdas that use it, where it would
    run again for every filter or array element. It never inlines the output of a generator.
    """
    return f"explode(array({expression}))"


def let(result: str, **bindings: str) -> str:
    """Evaluate ``result`` with named bindings. Each is evaluated once and can use earlier ones.

    Each binding is the initial value of an ``aggregate`` over an empty array. This avoids the copy
    that a projection or ``transform`` would make, which matters for values as large as a report.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (same, nothing) -> same, {name} -> {result})"
        )
    return result


def find_positions(array: str, condition: str) -> str:
    """Return the 0-based indices where ``condition`` holds for element ``item`` at index ``i``."""
    return f"array_compact(transform({array}, (item, i) -> IF({condition}, i, NULL)))"


def run_length(array: str, starts: str, run_index: str) -> str:
    """Return the length of run ``run_index`` when ``array`` is split at the indices ``starts``."""
    return f"(coalesce(get({starts}, {run_index} + 1), size({array})) - {starts}[{run_index}])"

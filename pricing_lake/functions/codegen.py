"""Whole-stage codegen workaround for very wide expressions."""

from __future__ import annotations

from collections.abc import Iterable


def wide_array_sql(expressions: Iterable[str]) -> str:
    """Build SQL for an array of dozens or hundreds of expressions.

    Whole-stage codegen would put them all into one method. The JVM does not JIT-compile methods
    over 8,000 bytes, which then run about ten times slower. An always-true lambda makes Spark
    generate the projection separately instead, split into small methods.
    """
    return (
        f"if(exists(array(true), _yes -> _yes), array({', '.join(expressions)}), NULL)"
    )

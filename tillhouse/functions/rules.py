"""Expressions for evaluating named rules and detecting changes between record versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted

# Maps rule names to row-level conditions, in order of precedence.
# A condition that evaluates to null does not match.
Rules = Mapping[str, Column]


def first_matching_rule(rules: Rules, default: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``default`` if none match."""
    rule_exprs = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*rule_exprs, F.lit(default).cast("string"))


def all_matching_rules(rules: Rules) -> Column:
    """Return the comma-separated names of all matching rules, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )


def attributes_differ(
    columns: Sequence[str], struct_column: str, null_safe: bool = True
) -> Column:
    """Check whether any column differs from the field of the same name in ``struct_column``.

    If ``null_safe`` is false, changes to or from null are ignored. The result is never null.
    """
    template = "NOT ({0} <=> {1}.{0})" if null_safe else "({0} <> {1}.{0}) IS TRUE"
    predicates = [
        template.format(quoted(name), quoted(struct_column)) for name in columns
    ]
    return F.expr(" OR ".join(predicates) or "false")

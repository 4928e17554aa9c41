"""Helpers to write Spark SQL expression text.

Expressions with many lambdas are built as SQL text and parsed once on the JVM
with ``F.expr``; building them through the Column API costs thousands of
Python-to-JVM calls per query.
"""

from __future__ import annotations


def lit(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(expr: str, values) -> str:
    """``expr IN (...)``, or false for an empty list."""
    values = list(values)
    if not values:
        return "false"
    return f"({expr}) IN ({', '.join(lit(v) for v in values)})"


def any_contains(expr: str, needles) -> str:
    """True when ``expr`` contains any of the plain substrings."""
    return "(" + " OR ".join(f"contains({expr}, {lit(n)})" for n in needles) + ")"


class Stages:
    """A chain of per-element computations over an array of structs, as SQL text.

    Each stage adds named fields computed from the fields so far. The whole chain
    is one ``transform`` per stage, so intermediate values live inside lambdas:
    the optimizer never sees them as columns it could inline into pushed-down
    filters, and the plan grows linearly with the number of stages.
    """

    def __init__(self, array_sql: str, fields):
        self.array = array_sql
        self.fields = list(fields)
        self._n = 0

    def add(self, fn) -> "Stages":
        """``fn(f)`` returns {name: sql}; ``f(field)`` gives the SQL of a current field."""
        var = f"s{self._n}"
        self._n += 1
        new = fn(lambda field: f"{var}.`{field}`")
        kept = [f"{lit(x)}, {var}.`{x}`" for x in self.fields if x not in new]
        added = [f"{lit(k)}, {v}" for k, v in new.items()]
        self.array = f"transform({self.array}, {var} -> named_struct({', '.join(kept + added)}))"
        self.fields = [x for x in self.fields if x not in new] + list(new)
        return self

    def keep(self, wanted) -> "Stages":
        wanted = [w for w in wanted if w in self.fields]
        return self.add(lambda f: {}) if not wanted else self._keep(wanted)

    def _keep(self, wanted) -> "Stages":
        var = f"s{self._n}"
        self._n += 1
        body = ", ".join(f"{lit(w)}, {var}.`{w}`" for w in wanted)
        self.array = f"transform({self.array}, {var} -> named_struct({body}))"
        self.fields = list(wanted)
        return self

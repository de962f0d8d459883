"""Table constraints: split rows into valid ones and a quarantine.

A database would reject a row that breaks NOT NULL or a length limit and
abort the load; here each row carries the list of rules it breaks, valid rows
go on and the rest are kept with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.schemas import TableSpec


def broken_rules(spec: TableSpec):
    """Array column naming every broken rule of ``spec`` (empty when valid)."""
    checks = []
    for c in spec.key + spec.required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c} is null")))
    for c, n in spec.max_length.items():
        checks.append(F.when(F.length(c) > n, F.lit(f"{c} longer than {n}")))
    return F.array_compact(F.array(*checks))


def enforce_constraints(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejected)``; ``rejected`` has an extra ``broken`` column."""
    flagged = df.withColumn("broken", broken_rules(spec))
    return flagged.filter(F.size("broken") == 0).drop("broken"), flagged.filter(F.size("broken") > 0)


def assert_no_rejects(rejected: DataFrame, table: str) -> None:
    """Strict mode: fail the load when any row is quarantined."""
    bad = rejected.limit(1).collect()
    if bad:
        raise ValueError(f"{table}: row breaks {bad[0]['broken']}")

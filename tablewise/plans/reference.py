"""Reference SQL (DuckDB dialect) stating what a job returns, used to test the Spark jobs.

Each query's SQL is a ``.sql`` file in ``sql/`` named after the job, or, for the
correlation matrices, built here from the column list. The SQL runs over the tables
registered as views under their own names.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from typing import Any

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL file ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def sql_files() -> dict[str, str]:
    """Every SQL file in ``sql/`` by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


def _lit(v: Any) -> str:
    return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"


def pearson_sql(source: str, cols: Sequence[str], names: Sequence[Any]) -> str:
    """All ordered pairs of ``cols`` of ``source`` (a SELECT with no nulls in ``cols``)."""
    k = len(cols)
    stats = [f'var_pop("{c}") AS v{i}' for i, c in enumerate(cols)]
    stats += [f'covar_pop("{cols[i]}", "{cols[j]}") AS c{i}_{j}' for i in range(k) for j in range(i + 1, k)]
    rows = []
    for i in range(k):
        for j in range(k):
            if i == j:
                expr = f"CASE WHEN v{i} IS NOT NULL THEN 1.0 END"
            else:
                a, b = min(i, j), max(i, j)
                expr = (
                    f"CASE WHEN v{a} = 0 OR v{b} = 0 THEN 'NaN'::DOUBLE "
                    f"ELSE greatest(-1.0, least(1.0, c{a}_{b} / sqrt(v{a} * v{b}))) END"
                )
            rows.append(f"SELECT {_lit(names[i])} AS col_a, {_lit(names[j])} AS col_b, {expr} AS corr FROM s")
    return f"WITH d AS ({source}), s AS (SELECT {', '.join(stats)} FROM d) " + " UNION ALL ".join(rows)


def spearman_sql(source: str, cols: Sequence[str], names: Sequence[Any]) -> str:
    """Pearson of average ranks (rank + (ties - 1) / 2) of ``cols`` of ``source``."""
    ranks = ", ".join(
        f'rank() OVER (ORDER BY "{c}") + (count(*) OVER (PARTITION BY "{c}") - 1) / 2.0 AS "{c}"' for c in cols
    )
    return pearson_sql(f"SELECT {ranks} FROM ({source})", cols, names)

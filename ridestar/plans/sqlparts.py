"""Small builders for the DuckDB SQL kept beside each model.

The DuckDB SQL states in plain DuckDB SQL what a model returns; tests run
it over the same Parquet tables and compare.  These helpers keep the shared
idioms (trimming Unicode white space, latest row per key) identical
everywhere.
"""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    """Strip leading and trailing Unicode white space (RE2 syntax)."""
    ws = r"[\s\x{0B}\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def latest_sql(inner: str, key: str, version: str, columns: list[str]) -> str:
    """Latest row per key with the library's tie-break: version desc NULLs last, then other columns."""
    others = [c for c in columns if c not in (key, version)]
    order = ", ".join([f"{version} desc nulls last"] + [f"{c} asc nulls first" for c in others])
    cols = ", ".join(columns)
    return (
        f"select {cols} from (select *, row_number() over (partition by {key} order by {order}) as rn "
        f"from ({inner}) as s) as ranked where rn = 1"
    )


def rounded(expr: str, places: int) -> str:
    """Round a quotient or mean half away from zero after fixing it to nine decimals."""
    return f"cast(round(cast({expr} as decimal(28,9)), {places}) as double)"


def with_views(views: dict[str, str], body: str) -> str:
    """``with name as (sql), ... body`` from an ordered mapping of view SQL."""
    ctes = ",\n".join(f"{name} as ({sql})" for name, sql in views.items())
    return f"with {ctes}\n{body}"

"""Layout-independent randomness.

Every random choice in the library (splits, folds, batches, bootstraps,
synthetic rows) is a pure function of a seed and the row's key, so results do
not depend on partitioning, executor loss or retries. The uniform value is the
first 13 hex digits of ``md5("seed:key")`` divided by 2**52, which any SQL
engine with md5 can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed, *keys) -> Column:
    """Uniform double in [0, 1) determined by ``seed`` and the key columns."""
    parts = [F.lit(str(seed))] + [F.coalesce(_as_col(k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(_SCALE)


def hash_sql(seed_expr: str, key_expr: str) -> str:
    """The same uniform value as DuckDB SQL, for oracle queries."""
    return (f"(('0x' || substr(md5({seed_expr} || ':' || CAST({key_expr} AS VARCHAR)), 1, 13))"
            f"::BIGINT / 4503599627370496.0)")


def _as_col(k):
    return F.col(k) if isinstance(k, str) else k

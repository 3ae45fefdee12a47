"""Shared building blocks: sessions, hashing, frame helpers, ordered sums."""

from augur.core.frames import distinct_rows, quote, ratio_columns, unpivot
from augur.core.hashing import uniform
from augur.core.ordered import running_totals
from augur.core.session import checkpoint_dir, get_session

__all__ = [
    "checkpoint_dir",
    "distinct_rows",
    "get_session",
    "quote",
    "ratio_columns",
    "running_totals",
    "uniform",
    "unpivot",
]

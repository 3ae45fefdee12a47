"""Frame comparison with float tolerance and order-free matching."""

from __future__ import annotations

import numpy as np
import pandas as pd


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-7, atol: float = 1e-9) -> None:
    assert list(sorted(got.columns)) == list(sorted(expected.columns)), (got.columns, expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g = got[cols].sort_values(keys).reset_index(drop=True)
    e = expected[cols].sort_values(keys).reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        numeric = a.dtype.kind in "fciub" and b.dtype.kind in "fciub"
        if numeric:
            aa = pd.to_numeric(a).astype(float).to_numpy()
            bb = pd.to_numeric(b).astype(float).to_numpy()
            assert np.allclose(aa, bb, rtol=rtol, atol=atol, equal_nan=True), (c, aa[:8], bb[:8])
        else:
            sa = a.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
            sb = b.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
            assert (sa.fillna("<null>") == sb.fillna("<null>")).all(), (c, list(sa[:8]), list(sb[:8]))

"""Skylines: the rows of a group that no other row beats in every respect."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Places of the points that no other point beats; lower is better in every column.

    A point is only beaten by points before it in sorted order, so each is compared with the
    unbeaten ones so far.  Equal points do not beat each other.
    """
    kept: list[int] = []
    best = np.empty_like(points)
    for place in np.lexsort(points.T[::-1]):
        point, so_far = points[place], best[:len(kept)]
        if not ((so_far <= point).all(axis=1) & (so_far < point).any(axis=1)).any():
            best[len(kept)] = point
            kept.append(place)
    return np.array(sorted(kept), int)


def skyline(rows: DataFrame, keys: Sequence[str], low: Sequence[str], high: Sequence[str], blocks: int = 32) -> DataFrame:
    """The rows of each group that no other row of the group beats.

    One row beats another if it is no worse in all measures (smaller in ``low``, larger in
    ``high``) and better in one.  Rows without some measure are left out.  Groups are first
    dealt into ``blocks``, whose skylines are found apart; only their rows are compared in the end.
    """
    def of(frame: pd.DataFrame) -> pd.DataFrame:
        columns = [frame[name].to_numpy(np.float64) for name in low] + [-frame[name].to_numpy(np.float64) for name in high]
        return frame.iloc[unbeaten(np.column_stack(columns))]

    measured = rows.dropna(subset=[*low, *high])
    dealt = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
    parts = measured.groupBy(*keys, dealt).applyInPandas(lambda frame: of(frame), rows.schema)
    return parts.groupBy(*keys).applyInPandas(lambda frame: of(frame), rows.schema)

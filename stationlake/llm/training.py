"""What the classifiers share: the held-out fold, bounded samples, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: str) -> Column:
    """True for the fifth of the rows that no model learns from; also where the key is NULL."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, bound: int, kind: str | None = None, least: int = 0) -> DataFrame:
    """About ``bound`` of the rows at most, chosen by a hash of the key; all if there are fewer.

    With a column ``kind``, about ``least`` rows of each kind are taken even if
    its share of the bound is smaller.
    """
    if kind is None:
        return rows.where(_drawn(key, F.lit(_share(bound, rows.count()))))
    sizes = {row[kind]: row["count"] for row in rows.groupBy(kind).count().collect()}
    common = _share(bound, sum(sizes.values()))
    rare = {name: _share(least, count) for name, count in sizes.items() if _share(least, count) > common}
    share = F.lit(common)
    for name, own in rare.items():
        share = F.when(F.col(kind) == name, own).otherwise(share)
    return rows.where(_drawn(key, share))


def _share(wanted: int, count: int) -> float:
    return min(1.0, wanted / max(count, 1))


def _drawn(key: str, share: Column) -> Column:
    """Whether a key's hash lies in the first part of its range; fine enough for a share of any size."""
    whole = 1 << 52
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(whole)) < share * whole


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits under which rows not trained on are likeliest.

    A row counts as its class but for one part in all rows and two, so that
    classes which separate fully don't drive every probability to 0 or 1.
    """
    if not len(classes):
        return 1.0
    doubt = 1 / (len(classes) + 2)
    wanted = np.full(logits.shape, doubt / max(logits.shape[1] - 1, 1))
    wanted[np.arange(len(classes)), classes] = 1 - doubt
    tried = np.geomspace(0.005, 20, 161)
    loss = [-(wanted * np.log(softmax(logits / t) + 1e-12)).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])

"""Ranges of repeated text per document, joined into runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the sorted arrays ``starts`` and ``ends`` of its ranges (null without any).

    ``ranges`` has doc_id, start and end.  A document's ranges are no more than its
    length, so they fit where its text does.
    """
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return texts.join(per_doc, "doc_id", "left")


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Mask of the places inside any range."""
    level = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(level)[:length] > 0


def list_column(batch, name: str) -> list[np.ndarray]:
    """The arrays of a list column, empty where it is null."""
    column = batch.column(name)
    values, places = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(places[:-1], places[1:])]

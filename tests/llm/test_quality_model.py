from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import quality_model as module


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    n = module.WORD_FEATURES + 15
    model = module.Model(rng.normal(size=n), rng.normal(size=(n, module.FACTORS)))
    place, value = rng.integers(0, n, 30), rng.normal(size=30) / 9
    expected = sum(model.weight[p] * v for p, v in zip(place, value))
    expected += sum(model.vectors[place[i]] @ model.vectors[place[j]] * value[i] * value[j] for i in range(30) for j in range(i))
    assert abs(model.parts(module.Features(np.array([0, 30]), place, value))[0][0] - np.clip(expected, -30, 30)) < 1e-9


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = module.fit(documents, labels.where(~held_out))
    found = module.quality_scores(documents, model).join(labels.where(held_out), "doc_id").toPandas()
    right = (found.score >= 0.7) == (found.quality == 1)
    assert len(found) > 300
    assert right[found.quality == 1].mean() > 0.97 and right[found.quality == 0].mean() > 0.9


def test_odd_rows_and_no_labels(spark, make_documents, odd_rows):
    labels = spark.createDataFrame([(900, 1), (906, None), (None, 0), (901, 0), (9999, 1)], "doc_id long, quality int")
    documents = make_documents(odd_rows)
    for some in (labels, labels.limit(0)):
        scores = [r.score for r in module.quality_scores(documents, module.fit(documents, some)).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    assert scores == [0.5] * len(odd_rows)

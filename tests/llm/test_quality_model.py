"""Quality scores: accuracy on labels the classifier has not seen."""

from __future__ import annotations

import zlib

import numpy as np

from consentry.llm.quality_model import quality_scores, score_quality


def test_held_out_labels_are_predicted(spark, medium):
    got = quality_scores(spark, medium).toPandas()
    docs = spark.read.parquet(f"{medium}/documents.parquet").count()
    assert len(got) == docs and got["score"].between(0, 1).all()
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 3 == 1 for i in got["doc_id"]]).all()
    rows = got[got["held_out"]].merge(spark.read.parquet(f"{medium}/labels.parquet").toPandas(), on="doc_id")
    good, bad = rows[rows["quality"] == 1]["score"].to_numpy(), rows[rows["quality"] == 0]["score"].to_numpy()
    order = (good[:, None] > bad).mean()
    assert order > 0.9 and np.mean(rows["predicted"] == rows["quality"]) > 0.9


def test_few_training_texts_suffice(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    rows = score_quality(docs, labels, most=100).where("held_out").join(labels, "doc_id").toPandas()
    assert np.mean(rows["predicted"] == rows["quality"]) > 0.8


def test_odd_rows_and_missing_labels(spark, documents):
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0), (77, 1)], "doc_id long, quality int")
    docs = documents([None, "", "a b", (None, "x"), (2, "a b")])
    assert score_quality(docs, labels).where("score BETWEEN 0 AND 1").count() == 5
    assert score_quality(docs.limit(0), labels).count() == 0
    assert score_quality(docs, labels.limit(0)).count() == 5

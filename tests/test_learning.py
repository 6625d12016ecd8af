"""Category classifier: hold-out accuracy and the shape of its predictions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.plans import core, learning


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_holdout_accuracy(spark, request, which):
    b = core.build(spark, request.getfixturevalue(which))
    labelled = learning.labelled_items(b.stg_pos_item)
    model = learning.train_category_model(labelled)
    m = learning.evaluate(model, labelled).collect()[0]
    assert m.evaluated > 0
    assert m.accuracy >= 0.90
    assert m.accuracy >= m.majority_share + 0.30


def test_predictions_cover_uncategorized_products(spark, small_dir):
    preds = learning.category_classifier(spark, small_dir)
    master = core.product_master_plan(spark, small_dir)
    todo = master.where(F.col("category").isNull() & F.col("product_name").isNotNull())
    assert preds.select("product_key").distinct().count() == preds.count() == todo.count()
    labels = {r.l for r in learning.labelled_items(core.build(spark, small_dir).stg_pos_item)
              .select(F.col("label_name").alias("l")).distinct().collect()}
    rows = preds.collect()
    assert all(r.predicted_category in labels for r in rows)
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)

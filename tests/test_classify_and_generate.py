"""Semantic type classifier accuracy on held-out records, and metadata generation."""

import os

from pyspark.sql import functions as F

from colscope.operators import classify
from colscope.sources.tables import read_table


def test_classifier_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    records = read_table(spark, folder, "column_records")
    declared = read_table(spark, folder, "catalog_columns")
    pred = classify.semantic_types(records, declared)
    held = pred.where("kind = 'record' AND held_out").join(
        records.select(F.col("object_id").alias("id"), "semantic_type"), "id"
    )
    acc = held.agg(F.avg((F.col("predicted") == F.col("semantic_type")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert pred.where("kind = 'declared'").count() == declared.select("database", "table_name", "column_name").distinct().count()
    assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert {r["predicted"] for r in pred.select("predicted").distinct().collect()} <= set(classify.LABELS)

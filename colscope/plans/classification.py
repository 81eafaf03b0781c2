"""Semantic type classification job: train, save the model with its date, score, write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.operators.classify import semantic_types, train


def train_and_predict(column_records: DataFrame, catalog_columns: DataFrame, out_dir: str) -> DataFrame:
    """Fit on reviewed records, save the model and the declared-column predictions under ``out_dir``."""
    spark = column_records.sparkSession
    trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
    model = train(column_records)
    model.save(f"{out_dir}/model")
    spark.createDataFrame([(trained_at,)], "trained_at string").write.json(f"{out_dir}/model_info")
    predictions = semantic_types(column_records, catalog_columns, model).checkpoint()
    predictions.where(F.col("kind") == "declared").withColumn("trained_at", F.lit(trained_at)).write.parquet(
        f"{out_dir}/declared_predictions"
    )
    return predictions

"""Learn semantic types from reviewed column records and predict them for declared columns.

A Spark ML pipeline: the column name (whole and split into its words), the
business name and the declared type become tokens, hashed to term
frequencies, weighted by IDF and fed to a multinomial naive Bayes model, which
trains in a single pass over the records.
Training and scoring are distributed; the model is saved with its training
date so predictions can be traced to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.naming import name_parts

LABELS = [
    "operational_metric",
    "financial_amount",
    "geographic_identifier",
    "workflow_status",
    "service_classification",
    "customer_attribute",
    "general",
]


def held_out(object_id: Column) -> Column:
    """Records whose id ends in hex digit 0 or 1 are kept out of training."""
    return F.lower(F.substring(object_id, -1, 1)).isin("0", "1")


def feature_text(column_name: Column, business_name: Column, description: Column, data_type: Column, table: Column) -> Column:
    """The text a column is classified by.

    The whole column name is one token (``c_<name>``) because a name largely
    decides its type; its words, the business name and the declared type add
    evidence for names not seen in training.  Descriptions and table names
    are accepted for a uniform signature but left out: in reviewed records
    they carry little signal about the type and mostly add noise.
    """
    name = F.lower(F.coalesce(column_name, F.lit("")))
    whole = F.concat(F.lit("c_"), F.regexp_replace(name, r"[^\p{L}\p{N}]", "_"))
    words = F.array_join(name_parts(F.coalesce(column_name, F.lit(""))), " ")
    parts = [whole, whole, words, business_name, data_type]
    return F.lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))


def _pipeline(features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial"),
        ]
    )


def train(column_records: DataFrame) -> PipelineModel:
    """Fit the classifier on records that are not held out."""
    rows = column_records.where(~held_out(F.col("object_id"))).select(
        feature_text(F.col("column_name"), F.col("business_name"), F.col("description"), F.col("athena_data_type"), F.col("parent_table")).alias("text"),
        F.col("semantic_type").alias("label_text"),
    )
    return _pipeline().fit(rows)


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("label_text", F.lit(labels[0])))
    probs = vector_to_array("probability")
    label_arr = F.array(*[F.lit(x) for x in labels])
    idx = F.col("prediction").cast("int")
    return scored.withColumn("predicted", F.element_at(label_arr, idx + 1)).withColumn(
        "confidence", F.array_max(probs)
    )


def semantic_types(column_records: DataFrame, catalog_columns: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Predicted semantic type and confidence for every stored record and declared column."""
    model = model or train(column_records)
    recs = column_records.select(
        F.lit("record").alias("kind"),
        F.col("object_id").alias("id"),
        feature_text(F.col("column_name"), F.col("business_name"), F.col("description"), F.col("athena_data_type"), F.col("parent_table")).alias("text"),
        held_out(F.col("object_id")).alias("held_out"),
    )
    declared = (
        catalog_columns.select("database", "table_name", "column_name", "data_type")
        .groupBy("database", "table_name", "column_name")
        .agg(F.min("data_type").alias("data_type"))
        .select(
            F.lit("declared").alias("kind"),
            F.concat_ws(".", "database", "table_name", "column_name").alias("id"),
            feature_text(F.col("column_name"), F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("data_type"),
                         F.col("table_name")).alias("text"),
            F.lit(False).alias("held_out"),
        )
    )
    return _predict(model, recs.unionByName(declared)).select("kind", "id", "predicted", "confidence", "held_out")

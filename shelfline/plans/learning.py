"""Learning jobs: filling missing store categories from item names.

Training, evaluation and scoring all run as Spark ML stages over
DataFrames: tokens and word pairs from the name (and brand) are hashed into
a fixed-width feature vector, so the model size does not grow with the
vocabulary, and a multinomial naive Bayes model trains in one aggregation
pass over the labelled rows.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.core import build
from shelfline.sources.layers import LayerStore
from shelfline.sources.tables import fresh_folder

NUM_FEATURES = 1 << 18


def category_label(c) -> F.Column:
    """Category with outer spaces removed and upper-cased, so case and padding variants are one class."""
    return F.upper(F.trim(c))


def labelled_items(staged_pos: DataFrame) -> DataFrame:
    """Named and categorized POS rows with their class and whether they are held out.

    Rows whose sku ends in 0 or 1 are held out for evaluation and never trained on.
    """
    rows = staged_pos.where(F.col("name").isNotNull() & F.col("category").isNotNull())
    return rows.select(
        "pos_sku", F.col("name").alias("text_name"), F.col("brand").alias("text_brand"),
        category_label(F.col("category")).alias("label_name"),
        F.col("pos_sku").rlike("[01]$").alias("held_out"),
    )


def category_pipeline() -> Pipeline:
    text = SQLTransformer(statement=(
        "SELECT *, concat_ws(' ', text_name, coalesce(text_brand, '')) AS text FROM __THIS__"
    ))
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    labels = StringIndexer(inputCol="label_name", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1)
    return Pipeline(stages=[text, tokens, pairs, both, tf, idf, labels, nb])


def train_category_model(labelled: DataFrame) -> PipelineModel:
    return category_pipeline().fit(labelled.where(~F.col("held_out")))


def _label_names(model: PipelineModel) -> list[str]:
    return model.stages[6].labels


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category name and its probability for rows with ``text_name``/``text_brand``."""
    if "label_name" not in rows.columns:
        rows = rows.withColumn("label_name", F.lit(None).cast("string"))
    scored = model.transform(rows)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=_label_names(model))
    out = to_name.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def evaluate(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Accuracy on held-out rows and the share of the most common held-out label, as one row."""
    held = score(model, labelled.where(F.col("held_out")))
    per_label = held.groupBy("label_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_category") == F.col("label_name")).alias("hits")
    )
    return per_label.agg(
        F.sum("n").cast("bigint").alias("evaluated"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on named, categorized POS items, report hold-out accuracy, store the model,
    and predict a category for every master product that no catalog categorizes."""
    b = build(spark, data_dir)
    store = LayerStore(spark, fresh_folder(spark, "category_classifier"))
    labelled = labelled_items(b.stg_pos_item)
    model = train_category_model(labelled)
    model.write().overwrite().save(os.path.join(store.root, "models", "category_classifier"))
    store.write(evaluate(model, labelled), "audit", "category_classifier_metrics")
    todo = b.dim_product_master.where(F.col("category").isNull() & F.col("product_name").isNotNull()).select(
        "product_key", F.col("product_name").alias("text_name"), F.col("brand").alias("text_brand")
    )
    return score(model, todo).select("product_key", "predicted_category", F.col("confidence").cast("double"))

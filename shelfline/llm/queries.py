"""Ready-made jobs over a folder of tables: each reads ``documents`` whole and returns a row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    close_vectors,
    filter_audit,
    language,
    licenses,
    line_quality,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    token_files,
    toxicity,
)
from shelfline.llm.sample import id_remainder
from shelfline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth of the documents."""
    return labels.where(id_remainder(5) != 0)


def mixed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix to source weights 5, 2, 1 takes from every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its lines, with a fifth of the ids held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    field = line_quality.line_field(docs, training_labels(read_table(spark, data_dir, "labels")))
    scores = line_quality.line_quality(docs, field)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read back each one's place and checksum."""
    return token_files.token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a quarter of the ids held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.language_profiles(docs.where(id_remainder(4) != 2))
    found = language.languages(docs, profiles)
    return found.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the ids held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.toxicity_model(docs, training_labels(read_table(spark, data_dir, "labels")))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the final verdict on every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.quality_verdicts(docs, quality_rules.quality_model(docs, read_table(spark, data_dir, "labels")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    packed = packing.pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 percent alike."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove by language, in every order they can run in."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents"))
    return filter_audit.audit_orders(failed, read_table(spark, data_dir, "labels"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return close_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.license_notices(read_table(spark, data_dir, "documents"))
    exact = F.filter("found", lambda m: m["exact"])
    starts = F.flatten(F.transform(exact, lambda m: m["starts"]))
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), names(exact).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )

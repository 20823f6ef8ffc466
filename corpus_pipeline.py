"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, so a document that is dropped
early costs nothing later. Stages are written as Parquet and read again, which
keeps plans short and lets a run go on after lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.decontamination import drop_leaks
from skora.llm.language import UNKNOWN, fit_language_model, label_languages
from skora.llm.near_duplicates import drop_near_duplicates
from skora.llm.packing import training_sequences
from skora.llm.personal_data import find_personal_data, mask_personal_data
from skora.llm.tokens import tokenizer_file
from skora.session import output_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; fill in missing labels.

    A text may mix any number of languages. Without a labelled row there is
    nothing to recognise a language by, so all texts stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return label_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(find_personal_data(docs, name="personal_data"), spans="personal_data")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 tokens, ready for training, with the pieces they hold."""
    return training_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 0, 2048)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_benchmark),
    ("personal data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows

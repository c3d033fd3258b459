"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as Parquet and
read again as the next stage's documents, so a stage that fails can be run again by itself.

Null and empty texts have no language and leave in the first stage. Of documents that are equal or nearly so the one
with the smallest id stays. An empty table gives no sequences; further columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.staging import stage
from tablescope.llm import decontamination, language, packing, private_data, simhash
from tablescope.session import ship_package
from tablescope.sources.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    ship_package(spark)
    found = "_found_language"
    model = language.fit_languages(docs)
    return docs.withColumn(found, language.predict(spark, model)).filter(~language.in_no_language(found, model)).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs, words=3, bits=2)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    ship_package(spark)
    return decontamination.remove_contaminated(docs, load(spark, data_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; the character count follows the new text."""
    ship_package(spark)
    clean = docs.withColumn("text", private_data.masked(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences: one row per piece, with its token ids."""
    ship_package(spark)
    return packing.packing_report(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus_{name}", sampled=False)
    return docs

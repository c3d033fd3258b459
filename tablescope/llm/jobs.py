"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.llm import byte_pairs, decontamination, html_text, importance, language, packing, private_data, quality, simhash, substrings, urls, vectors
from tablescope.session import ship_package
from tablescope.sources.tables import load


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return load(spark, data_dir, name)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again somewhere."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits a language model of the documents labelled good and harmless."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_articles(_table(spark, data_dir, "pages"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with nearly the same direction."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def find_test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is verbatim text of the benchmark."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity fingerprint and near-duplicate group of every document."""
    return simhash.duplicate_report(_table(spark, data_dir, "documents"))


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold addresses, card and phone numbers."""
    return private_data.private_data_report(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.packing_report(_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page lets it into the corpus."""
    pages = _table(spark, data_dir, "pages")
    return urls.judge_urls(pages, words=urls.count_words(pages))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, and the text decoded from them, as digests."""
    return byte_pairs.encoding_report(_table(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document looks like the benchmark, and the tenth drawn for it."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

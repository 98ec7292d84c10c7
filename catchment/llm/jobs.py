"""Each operator applied to whole tables: ``job(spark, data_dir)`` reads ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.encoding import encode_documents
from catchment.llm.labelled import held_out
from catchment.llm.language_model import score_documents
from catchment.llm.lines import drop_repeated_lines
from catchment.llm.packing import pack_documents
from catchment.llm.page_text import fit_labeller, main_text
from catchment.llm.quality import fit_quality, quality_score
from catchment.llm.similarity import similar_documents
from catchment.llm.toxicity import fit_toxicity, toxicity_score
from catchment.llm.url_rules import judge_urls
from catchment.llm.vectors import highest_products, nearest_vectors
from catchment.sources.storage import read_table

KEEP_FROM = 0.3
QUALITY_TEST = (5, 0)
TOXICITY_TEST = (4, 2)
LANGUAGE_MODEL_TEST = (5, 1)
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), leave_out=QUALITY_TEST)
    return (docs.select("doc_id", held_out("doc_id", *QUALITY_TEST).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), leave_out=TOXICITY_TEST)
    return (docs.select("doc_id", held_out("doc_id", *TOXICITY_TEST).alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: links of three quarters or more of their five-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a padded training batch."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def encoded_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), file)
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them many documents share, and a digest of what is left without those."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    test = held_out("doc_id", *LANGUAGE_MODEL_TEST)
    scores = score_documents(docs, ~test)
    return scores.select("doc_id", test.alias("held_out"), *scores.columns[1:])


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by the graph index."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def highest_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding, exactly."""
    return highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def judged_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text, without menus, notices, adverts, forms and comments."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text(fit_labeller(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

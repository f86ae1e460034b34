"""Named jobs over the stored text tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.llm import bpe as BPE
from rinkcast.llm import decontamination as DE
from rinkcast.llm import embeddings as EM
from rinkcast.llm import languages as LA
from rinkcast.llm import licenses as LI
from rinkcast.llm import likelihood as LM
from rinkcast.llm import near_duplicates as ND
from rinkcast.llm import personal as PE
from rinkcast.llm import secrets as SE
from rinkcast.llm import shards as SH
from rinkcast.llm import toxicity as TO
from rinkcast.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fixed part that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 0.8 or more."""
    return ND.near_duplicates(read_table(spark, base, "documents"), words=2)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of pattern spans, and all spans."""
    docs = read_table(spark, base, "documents")
    found = SE.find_secrets(docs, SE.random_string_weights(SE.corpus_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == SE.KINDS.index(kind))).cast("bigint")
    fixed = F.filter("spans", lambda x: x["kind"] < len(SE.PATTERNS))
    return found.select(F.col("id").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in SE.PATTERNS],
                        F.sha2(SE.listed(fixed), 256).alias("base_sha256"), SE.listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return SH.balanced_shards(read_table(spark, base, "documents"), 16)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    found = LA.identify_languages(docs, LA.language_models(docs.filter(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "shares")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    labelled = labels.filter(~held_out(4, 2)).select("doc_id", "toxic").join(docs.select("doc_id", "text"), "doc_id")
    found = TO.score_toxicity(docs, TO.train_toxicity(labelled))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary in $TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return BPE.encode_texts(read_table(spark, base, "documents"), vocabulary, with_ids=False)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more."""
    return EM.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages that documents hold, whole or reworded."""
    return DE.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document."""
    return LI.find_licenses(read_table(spark, base, "documents"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, base, "documents")
    found = LM.score_texts(docs, LM.train_language_model(docs.filter(~held_out(7, 2))))
    return found.withColumn("held_out", held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the first four kinds' spans, and all spans."""
    found = PE.find_personal_data(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == PE.KINDS.index(kind))).cast("bigint")
    common = F.filter("spans", lambda x: x["kind"] < 4)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PE.KINDS[:4]],
                        F.sha2(PE.listed_spans(common), 256).alias("base_sha256"), PE.listed_spans(F.col("spans")).alias("spans"))

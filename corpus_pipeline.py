"""Prepare a text corpus for training: five stages from raw documents to tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Between stages the
documents are stored as Parquet. All but the last stage return the columns of their
input. ``sf_dir`` is the folder of the stored tables, of which ``benchmark`` is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.llm.bpe import encode_texts
from rinkcast.llm.decontamination import find_leaks
from rinkcast.llm.languages import UNKNOWN, identify_languages, language_models
from rinkcast.llm.near_duplicates import near_duplicates
from rinkcast.llm.secrets import corpus_samples, find_secrets, masked, random_string_weights
from rinkcast.session import stash
from rinkcast.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one value, so that operators hand it through, beside its text."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: NULL, empty and letterless texts.

    The models learn from the documents' own ``lang``. If none is given, all are kept.
    """
    models = language_models(docs)
    if not models[0]:
        return docs
    found = identify_languages(_whole(docs), models, id_col="row")
    return found.filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of its runs of five words.

    Rows are numbered first, so repeated rows and ids are told apart. Texts without
    words have no duplicates.
    """
    numbered = stash(_whole(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")
    extra = near_duplicates(numbered, id_col="number").filter(~F.col("kept")).select("number")
    return numbered.join(extra, "number", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    key = F.struct("doc_id", F.xxhash64("text"))
    leaks = find_leaks(docs.select(key.alias("key"), "text"), read_table(spark, sf_dir, "benchmark"), id_col="key")
    found = leaks.select("key.*").toDF("leak_id", "leak_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["leak_id"]) & (F.xxhash64(docs["text"]) == found["leak_hash"])
    return docs.join(found, same, "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask; all documents stay. ``n_chars`` follows the new text."""
    found = find_secrets(_whole(docs), random_string_weights(corpus_samples(docs)), id_col="row")
    clean = found.select(F.col("id").alias("row"), F.when(F.col("id.text").isNotNull(), masked(F.col("text"), F.col("spans"))).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("bigint")}
    return clean.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document under the 50k byte-level vocabulary in $TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``, each result stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

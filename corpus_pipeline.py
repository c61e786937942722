"""From raw documents to packed training sequences.

Documents of poor quality go first, then those whose language cannot be told;
of near-duplicates one stays; personal data is masked; and what is left is
tokenized and packed.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import attach, prepare, read_table
from parkpulse.llm.langid import UNDETERMINED, language_of, learn_languages
from parkpulse.llm.ngram_join import ngram_duplicates, text_key
from parkpulse.llm.packing import packed_sequences
from parkpulse.llm.pii import mask_personal_data
from parkpulse.llm.quality import learn_quality, quality_of
from parkpulse.session import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are at least as likely good as bad, by the labels of ``folder``."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_of(F.col("text"), model) >= 0.5)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is found and not ambiguous."""
    prepare(spark)
    found = language_of(F.col("text"), learn_languages(docs))
    told = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return told.where((F.col("found.lang_pred") != UNDETERMINED) & ~F.col("found.ambiguous")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, once.
    Texts without words are no duplicates and stay."""
    prepare(spark)
    key = ["owner", "text_hash"]
    found = ngram_duplicates(docs).where("n_shingles > 0").groupBy(F.coalesce("doc_id", F.lit(-1)).alias("owner"), "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    copies = staged(found.where("not kept or n > 1").select(*key, "kept"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), *text_key())
    single = attach(rows, copies.select(key), key, "left_anti", 32).select("doc.*")
    repeated = copies.where("kept").select(key)
    if repeated.isEmpty():
        return single
    return single.unionByName(attach(rows, repeated, key, "left_semi", 32).dropDuplicates(key).select("doc.*"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    prepare(spark)
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    prepare(spark)
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

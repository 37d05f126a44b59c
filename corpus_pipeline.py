"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet and read again by the next, so a run that breaks off
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.mixing import mix_sources, take_mix
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.llm.packing import packed_sequences
from tillroll.llm.privacy import hide_personal_data
from tillroll.llm.quality import keep_good_documents
from tillroll.llm.tables import read_table
from tillroll.llm.tokens import tokenizer_file
from tillroll.session import job_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by labels."""
    return hide_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the token ids of each piece of each document, and where they stand."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", quality), ("near dedup", near_dedup), ("privacy", privacy), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; their tables stay in the shared folder."""
    docs, out = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

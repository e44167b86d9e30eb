"""From raw documents to packed training sequences, in five stored stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.llm import mixing, packing, quality, simhash, substrings
from freshet.llm.common import bound_batches, table
from freshet.session import new_work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality vote rejects."""
    bound_batches(spark)
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality.good_documents(docs, model, least=0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint."""
    bound_batches(spark)
    return simhash.one_of_each_group(docs, shingle=4, bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    bound_batches(spark)
    return substrings.cut_repeated_passages(docs, window=50)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from the sources at weights 1, 2, 3, some of them more than once."""
    bound_batches(spark)
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 4096 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_file(), keep_tokenizer=False)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicate documents", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is stored and read again."""
    folder = new_work_path(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

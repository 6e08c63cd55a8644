"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER TARGET_FOLDER

Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the
next, so losing an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm.frames import apply_preserving_schema
from tariffloom.llm.mixing import explode_copies, plan_mix
from tariffloom.llm.near_dedup import drop_near_duplicates
from tariffloom.llm.packing import pack_sequences
from tariffloom.llm.quality import score_quality
from tariffloom.llm.queries import (
    MIX_CONFIG,
    load_packing_encoder,
    quality_model,
    read_table,
)
from tariffloom.llm.substring_dedup import remove_repeated_passages
from tariffloom.session import build_session, new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and blank texts are scored with
    the label prior. If there are no labels, all documents are kept."""
    model = quality_model(spark, sf_dir)
    return apply_preserving_schema(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ``doc_id`` per group.
    Documents with no words are never treated as duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and update ``n_chars``.
    Documents with every word removed are dropped; those with none removed are unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    updated_n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return apply_preserving_schema(docs, deduplicate_passages, n_chars=updated_n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets. Copies keep their ``doc_id``,
    and null is treated as a separate source."""
    return apply_preserving_schema(
        docs, lambda df: explode_copies(plan_mix(df, **MIX_CONFIG))
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 1,024 token ids, with its pieces and their ``doc_ids``.
    Every copy is packed, and null text is encoded as just the end-of-document token."""
    sequences = pack_sequences(docs, load_packing_encoder(spark))
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    given = parser.parse_args()
    run(build_session("corpus-pipeline"), given.data).write.parquet(given.target)

"""Clean a text corpus and mix it for training, one written stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its output is written before
the next stage starts, so a lost executor never sends a run back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_corpus_table
from riskloom.llm.contamination import drop_contaminated
from riskloom.llm.mixing import mixed_text
from riskloom.llm.near_copies import keep_one_of_each_group
from riskloom.llm.repeats import cut_repeats
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import fresh_work_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, read_corpus_table(spark, data_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text; the character count follows the text."""
    return cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix what is left to the target weights of its sources, in shuffled shards."""
    return mixed_text(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_repeats),
    ("benchmark text", remove_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the written mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Stages of the corpus pipeline: ``(spark, docs, tables_dir)`` to the documents that go on.

``docs`` has the columns of the ``documents`` table.  All stages but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.carried import packed, row_id, unpacked
from epiframe.llm.contamination import clean_documents
from epiframe.llm.language import fitted_model, identify_language
from epiframe.llm.lines import drop_lines
from epiframe.llm.mixing import mix_sources
from epiframe.llm.similarity import similar_groups
from epiframe.session import new_work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; texts without a letter go."""
    return unpacked(identify_language(packed(docs), fitted_model(docs, F.lit(True))).where("lang_pred <> 'und'"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; their length follows the new text."""
    kept = unpacked(drop_lines(packed(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group that shares 80% of its five-word shingles; one row of each ``doc_id``."""
    folder = new_work_folder(spark, "once")
    docs.withColumn("_id", row_id()).dropDuplicates(["_id"]).write.parquet(folder)  # of rows that differ, all reads get the same one
    once = spark.read.parquet(folder)
    groups = similar_groups(once.select(F.col("_id").alias("doc_id"), "text"), width=5, percent=80)
    first = groups.where(F.col("component_id") == F.col("doc_id")).select(F.col("doc_id").alias("_id"))
    return once.join(first, "_id", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: documents that are taken, with ``copies`` to repeat each one."""
    return mix_sources(docs).where("_copies > 0").select(*docs.columns, F.col("_copies").alias("copies"))

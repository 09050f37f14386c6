"""Prepare a corpus for training: language, repeated lines, near copies, benchmark text, source mix.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)`` and returns the
documents it keeps; ``run`` writes every stage's result as Parquet in the shared work folder and
reads it back for the next one, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm import stages
from epiframe.session import new_work_folder

STAGES = [
    ("language", stages.keep_known_languages),
    ("lines", stages.drop_repeated_lines),
    ("near copies", stages.keep_one_of_each_group),
    ("benchmark", stages.drop_benchmark_text),
    ("mix", stages.mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the mixed corpus."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

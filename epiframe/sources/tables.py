"""Access to the input tables, one Parquet file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PATIENT_RECORDS = "patient_records"
PROCUREMENTS = "procurements"
PROVINCE_REPORTS = "province_reports"
REGION_BULLETINS = "region_bulletins"
POSITIVITY_SAMPLES = "positivity_samples"
LANDING_LINES = "landing_lines"
RESULT_CELLS = "result_cells"

TABLES = (PATIENT_RECORDS, PROCUREMENTS, PROVINCE_REPORTS, REGION_BULLETINS,
          POSITIVITY_SAMPLES, LANDING_LINES, RESULT_CELLS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of rows.

    A table stored as a single file is streamed from its parent folder with a file-name filter,
    because the file source needs a folder.  A table stored as a folder of part files is streamed
    part by part.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on the file system that holds ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match a pattern, on the file system that holds them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or [] if status.isDirectory()]


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in a folder; none if it is absent."""
    return [path.rsplit("/", 1)[1] for path in glob_folders(spark, f"{folder}/*=*")]

"""Table locations and declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WIKI_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PASSENGERS_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.IntegerType()),
        T.StructField("Pclass", T.IntegerType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()),
        T.StructField("Parch", T.IntegerType()),
        T.StructField("Ticket", T.StringType()),
        T.StructField("Fare", T.DoubleType()),
        T.StructField("Cabin", T.StringType()),
        T.StructField("Embarked", T.StringType()),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("shard_index", T.IntegerType()),
        T.StructField("folders", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("wall_seconds", T.DoubleType()),
        T.StructField("exit_code", T.IntegerType()),
    ]
)

SCHEMAS = {"wiki_files": WIKI_FILES_SCHEMA, "passengers": PASSENGERS_SCHEMA, "job_runs": JOB_RUNS_SCHEMA}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside a data folder (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table; tables with a declared schema are read with it, not inferred."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table, or None if nothing was ever written there; other errors are not hidden."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise

"""Schema-enforced reads of the project's tables.

Every table is read with its declared schema: columns come out in the
declared order and types whatever the file holds, absent optional columns
appear as typed nulls, and non-finite doubles (NaN, infinities) become
nulls, since a NaN would compare above every rule limit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.sources.schemas import SESSIONS, TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of Parquet)."""
    single = os.path.join(base_dir, f"{name}.parquet")
    return single


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as nulls,
    and turn NaN and infinite doubles into nulls."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
            if isinstance(field.dataType, T.DoubleType):
                c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        elif field.name == "subscriber_id":
            continue  # never made up: whoever needs it fails without it
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a project table by name with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), TABLES[name])


def read_sessions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Sessions from Parquet or JSON-lines documents, conformed to the session schema.

    No ``usage_mb`` column is added: its presence would change the offline
    usage definition.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "json":
        raw = spark.read.schema(SESSIONS).json(path)
    else:
        raise ValueError(f"unsupported session format: {fmt}")
    return conform(raw, SESSIONS)


def read_sessions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The session table as a stream with the same schema as the batch read.

    ``path`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single file, which is then watched in its folder by name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return conform(reader.parquet(path), SESSIONS)

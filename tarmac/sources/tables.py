"""Reading the desk's Parquet tables.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
root folder.  Reads are lazy; Catalyst prunes the columns a job uses and
pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import apply_job_conf


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_job_conf(spark)
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """A CSV export read with a fixed schema: ``(rows, rejects)``.

    Lines that do not fit the schema (a field that does not parse as its
    type, too many or too few fields) go to ``rejects`` with the raw line
    and whatever fields did parse, instead of being dropped or failing the
    job.
    """
    corrupt = "_corrupt_record"
    full = T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())])
    raw = (
        spark.read.schema(full).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt).option("multiLine", "false").csv(path)
    )
    names = [f.name for f in schema.fields]
    tagged = raw.select(*names, F.col(corrupt).alias("raw_line"), F.input_file_name().alias("file"))
    rows = tagged.where(F.col("raw_line").isNull()).select(*names)
    # The parsed fields stay beside the raw line: Spark refuses a query of
    # the corrupt-record column alone, and they show which field failed.
    rejects = tagged.where(F.col("raw_line").isNotNull()).select(
        "file", "raw_line", *names, F.lit("line does not fit the schema").alias("reject_reason")
    )
    return rows, rejects

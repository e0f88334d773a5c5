"""Immutable Parquet directories. This module never overwrites or deletes a file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.errors import SchemaError
from tablesync.sources.folders import HadoopFolder
from tablesync.sources.literal import create_empty_df


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet directories or individual files that are read together with one declared schema."""

    folders: tuple[str, ...]
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all paths into one DataFrame."""
        if not self.folders:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*self.folders)


@dataclass(frozen=True)
class PartitionedFiles:
    """A dataset partitioned by a string column, with one directory per value."""

    rows: DataFrame
    folders: Mapping[str, str]

    def part(self, values: Sequence[str], columns: Sequence[str]) -> ParquetFiles:
        """Return the partitions for ``values``, projected to ``columns``."""
        paths = tuple(self.folders[value] for value in values if value in self.folders)
        return ParquetFiles(
            paths, StructType([self.rows.schema[name] for name in columns])
        )


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files with a declared schema, raising ``SchemaError`` if any column is missing.

    Spark would fill a missing column with nulls, which a load would then publish as changes. A
    malformed record also fails the job, since a dropped row would be treated as a delete.
    """
    options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    df = spark.read.load(path, file_format, schema, **options)
    if schema is None or not (files := df.inputFiles()):
        return df
    expected = {name.lower() for name in df.columns}

    def infer_columns(input_path: str) -> set[str]:
        inferred_df = spark.read.load(
            input_path, file_format, mergeSchema=True, **options
        )
        return {name.lower() for name in inferred_df.columns}

    def validate_columns(file_path: str) -> set[str]:
        actual = (
            _read_footer_columns(spark, file_path)
            if file_format == "parquet"
            else infer_columns(file_path)
        )
        # JSON omits null fields, so a column only counts as missing if an unexpected one appears.
        if expected - actual and (file_format != "json" or actual - expected):
            raise _build_missing_columns_error(file_path, expected, actual)
        return actual

    first_file_columns = validate_columns(unquote(min(files)))
    if len(files) > 1 and infer_columns(path) != first_file_columns:
        for file in _find_files_with_all_null_columns(df):
            validate_columns(file)
    return df


def require_stored_columns(rows: DataFrame) -> None:
    """Raise if ``rows`` is read directly from a ``.parquet`` file missing any of its columns."""
    expected = {name.lower() for name in rows.columns}
    for file in _find_files_with_all_null_columns(rows):
        actual = (
            _read_footer_columns(rows.sparkSession, file)
            if file.endswith(".parquet")
            else expected
        )
        if expected - actual:
            raise _build_missing_columns_error(file, expected, actual)


def write_files(rows: DataFrame, parent: str, **options: str) -> ParquetFiles:
    """Write ``rows`` to a new directory under ``parent``, passing ``options`` to the writer."""
    path = f"{parent}/{uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return ParquetFiles((path,), rows.schema)


def write_split(rows: DataFrame, parent: str, column: str) -> PartitionedFiles:
    """Write ``rows`` in one pass to a new directory under ``parent``, partitioned by ``column``.

    This lets one shuffle feed several outputs without caching or recomputation.
    """
    spark = rows.sparkSession
    path = f"{parent}/{uuid4().hex}"
    rows.write.partitionBy(column).parquet(path)
    prefix = f"{column}="
    partition_paths = {
        unquote(name.removeprefix(prefix)): f"{path}/{name}"
        for name in HadoopFolder(spark, path).subfolders()
        if name.startswith(prefix)
    }
    return PartitionedFiles(
        spark.read.schema(rows.schema).parquet(path), partition_paths
    )


def _build_missing_columns_error(
    path: str, expected: set[str], actual: set[str]
) -> SchemaError:
    return SchemaError(
        f"{path} lacks {sorted(expected - actual)}; it has {sorted(actual)}"
    )


def _find_files_with_all_null_columns(rows: DataFrame) -> list[str]:
    """Return the files with an all-null column. Only these files can be missing a column."""
    min_non_null_count = F.array_min(F.array(*map(F.count, rows.columns))).alias(
        "fewest"
    )
    counts_df = (
        rows.withColumn("_file", F.input_file_name())
        .groupBy("_file")
        .agg(min_non_null_count)
    )
    return [
        unquote(file) for file, _ in counts_df.where(F.col("fewest") == 0).collect()
    ]


def _read_footer_columns(spark: SparkSession, file: str) -> set[str]:
    """Read lowercase column names from a Parquet footer, avoiding a schema inference job."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader = apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(hadoop_conf, apache.hadoop.fs.Path(file))
    return {
        field.getName().lower()
        for field in footer.getFileMetaData().getSchema().getFields()
    }

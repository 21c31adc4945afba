"""Readers for the raw NAV history, the scheme master and the other input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navmill.errors import InputError
from navmill.operators.prices import cast_navs
from navmill.operators.schemes import typed_schemes
from navmill.sources import schemas
from navmill.sources.csv_files import read_csv, require_columns


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with an inferred schema."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"{path} is absent or holds no Parquet data") from error


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: schemas.Columns
) -> DataFrame:
    """Read Parquet by column name with an explicit schema. Missing columns raise ``InputError``."""
    require_columns(read_parquet(spark, path), schema, path)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_scheme_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheme file as Parquet if the path ends in ``.parquet``, otherwise as CSV."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet_with_schema(spark, path, schemas.SCHEME_MASTER)
    return read_csv(spark, path, schemas.SCHEME_MASTER)


def read_raw_schemes(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheme file in its declared column order, casting codes and flags from strings."""
    return read_scheme_file(spark, path).select(
        *(
            col(name).cast(data_type)
            for name, data_type in schemas.SCHEME_MASTER.items()
        )
    )


def scan_nav_history(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read the typed NAV history. A malformed date fails the job that evaluates it."""
    return cast_navs(
        read_parquet_with_schema(spark, path, schemas.NAV_HISTORY), strict=True
    )


def scan_scheme_master(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read the typed scheme master. A malformed date fails the job that evaluates it."""
    return typed_schemes(read_raw_schemes(spark, path), strict=True)


def _validate_dates_eagerly(df: DataFrame) -> DataFrame:
    """Evaluate all date columns now, since downstream filters could skip malformed values."""
    date_columns = [name for name, data_type in df.dtypes if data_type == "date"]
    df.select(*date_columns).write.format("noop").mode("append").save()
    return df


def load_nav_history(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed NAV history. Malformed dates fail fast; unparseable NAVs become null."""
    return _validate_dates_eagerly(scan_nav_history(spark, path))


def load_scheme_master(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed scheme master. Malformed dates fail fast; unparseable amounts become null."""
    return _validate_dates_eagerly(scan_scheme_master(spark, path))

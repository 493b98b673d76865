"""Read and validate input tables against their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamReader

from adwinnow.functions.measures import MONEY_TYPE, MONEY_SUM_TYPE
from adwinnow.sources import schemas
from adwinnow.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

# A directory with one ``<table>.parquet`` per table, or a map of table name to path or DataFrame.
DataDir = str | Mapping[str, str | DataFrame]

MAX_ACCOUNTS = 100_000

# Stored types that the Parquet reader converts losslessly to a declared type.
_READABLE_AS = {
    "timestamp_ntz": "timestamp",
    "int": "bigint",
    "float": "double",
    MONEY_TYPE: MONEY_SUM_TYPE,
}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has an incompatible type."""


def resolve_table_source(data_dir: DataDir, name: str) -> str | DataFrame:
    return (
        data_dir[name]
        if isinstance(data_dir, Mapping)
        else f"{data_dir}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: DataDir, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC.

    With ``missing_ok``, return an empty DataFrame if the table does not exist yet.
    """
    if missing_ok and not _table_exists(spark, data_dir, name):
        log.warning("there is no table %s; taking it as empty", name)
        return cast_to_schema(spark.range(0), name)
    source = resolve_table_source(data_dir, name)
    if isinstance(source, DataFrame):
        return cast_to_schema(source, name)
    return load_with_schema(spark.read, source, name)


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast any DataFrame, such as a catalog table or a CSV export, to the named table's schema."""
    source_columns = _resolve_columns(df, name)

    def build_source_expr(column: str) -> str:
        if column not in source_columns:
            return "NULL"
        header, dtype = source_columns[column]
        return (
            f"string(`{header}`) || 'Z'" if dtype == "timestamp_ntz" else f"`{header}`"
        )

    fields = schemas.TABLES[name].items()
    return df.selectExpr(
        *(
            f"cast({build_source_expr(col)} AS {dtype}) AS {col}"
            for col, dtype in fields
        )
    )


def load_with_schema(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Load Parquet files with the named table's schema, in batch or as a stream."""
    schema = schemas.TABLES[name]
    aliases = schemas.HEADER_ALIASES.get(name, {})
    read_schema = {
        **schema,
        **{header: schema[column] for column, header in aliases.items()},
    }
    df = reader.schema(schemas.to_ddl(read_schema)).parquet(path)
    for column, header in aliases.items():
        df = df.withColumn(column, coalesce(column, header)).drop(header)
    return df


def validate_table_schemas(
    spark: SparkSession, data_dir: DataDir, *names: str, optional: Collection[str] = ()
) -> None:
    """Raise ``SchemaMismatchError`` unless the tables have their declared columns.

    Reading with a declared schema fills a missing column with nulls. Jobs that publish a model
    call this first to fail fast on a renamed export column. Types are checked only for file
    sources, since DataFrame sources are cast.
    """
    errors = []
    for name in names:
        source = resolve_table_source(data_dir, name)
        is_dataframe = isinstance(source, DataFrame)
        source_columns = _resolve_columns(
            source if is_dataframe else spark.read.parquet(source), name
        )
        for column, expected_type in schemas.TABLES[name].items():
            _, actual_type = source_columns.get(column, (None, expected_type))
            if column not in source_columns and column not in optional:
                errors.append(f"{name}.{column} is missing")
            elif not is_dataframe and expected_type not in (
                actual_type,
                _READABLE_AS.get(actual_type),
            ):
                errors.append(f"{name}.{column} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def read_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read report pages from JSON Lines files, one ``insight_pages`` row per line.

    A corrupt line becomes the page body, so it is quarantined along with the other
    malformed pages.
    """
    raw_df = spark.read.option("timeZone", "UTC").json(
        landing_dir,
        schema=schemas.to_ddl({**schemas.INSIGHT_PAGES, "damaged_line": "string"}),
        columnNameOfCorruptRecord="damaged_line",
    )
    return raw_df.withColumn("body", coalesce("damaged_line", "body")).drop(
        "damaged_line"
    )


def read_enabled_accounts(spark: SparkSession, data_dir: DataDir) -> list[str]:
    """Collect the account IDs to fetch. They are configuration data, used to filter scans."""
    enabled_df = (
        read_table(spark, data_dir, "ad_accounts")
        .filter("enabled")
        .select("account_id")
    )
    accounts = enabled_df.take(MAX_ACCOUNTS + 1)
    if len(accounts) > MAX_ACCOUNTS:
        raise ValueError(
            f"over {MAX_ACCOUNTS} enabled accounts; pass them to the job in groups"
        )
    return sorted(account.account_id for account in accounts)


def _table_exists(spark: SparkSession, data_dir: DataDir, name: str) -> bool:
    if isinstance(data_dir, Mapping):
        return name in data_dir
    return HadoopDirectory(spark, str(data_dir)).has(f"{name}.parquet")


def _resolve_columns(df: DataFrame, name: str) -> dict[str, tuple[str, str]]:
    """Map each column's declared name to its source header and data type."""
    header_to_column = {
        header: column
        for column, header in schemas.HEADER_ALIASES.get(name, {}).items()
    }
    return {
        header_to_column.get(header.lower(), header.lower()): (header, dtype)
        for header, dtype in df.dtypes
    }

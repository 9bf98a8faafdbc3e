"""Readers for the ledger tables.

Every table is read under its declared schema. For self-describing formats
(Parquet, ORC) every file's own schema is compared with the declared one first,
so a renamed, missing or retyped column in any file of a folder fails the read
instead of silently turning into NULLs. Executors read the footers, several
files at a time; no data is scanned for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stresslens import schemas

SELF_DESCRIBING = {"parquet", "orc"}
FOOTERS_AT_ONCE = 16


class SchemaMismatchError(ValueError):
    """The stored columns do not match the declared schema."""


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType and not (
            # Parquet timestamps written without a zone read back as TIMESTAMP_NTZ.
            isinstance(f.dataType, T.TimestampType) and isinstance(have[f.name], T.TimestampNTZType)
        ):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: Iterable[str], schema: T.StructType, fmt: str = "parquet", **options) -> None:
    """Raise ``SchemaMismatchError`` if any of the files has other columns than ``schema`` declares."""

    def check(path: str) -> None:
        _check_schema(spark.read.format(fmt).options(**options).load(path).schema, schema, path)

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, files))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table under ``schema``; fail when the stored columns differ."""
    fmt = fmt.lower()
    names = [f.name for f in schema.fields]
    if fmt in SELF_DESCRIBING:
        check_files(spark, spark.read.format(fmt).options(**options).schema(schema).load(path).inputFiles(), schema, fmt, **options)
    elif fmt == "csv":
        options = {"header": "true", "mode": "FAILFAST", **options}
        header = spark.read.format(fmt).options(**options).load(path).columns
        if header != names:
            raise SchemaMismatchError(f"{path}: header {header} does not match {names}")
        # Check every file's header against the schema instead of trusting column order.
        options.setdefault("enforceSchema", "false")
    elif fmt == "json":
        # Mistyped values fail the read rather than becoming NULL.
        options = {"mode": "FAILFAST", **options}
    df = spark.read.format(fmt).options(**options).schema(schema).load(path)
    return df.select(names)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}")


def read_ledger(
    spark: SparkSession,
    txns_path: str,
    holders_path: str,
    fmt: str = "parquet",
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Load the raw transaction deliveries and the holder table under fixed schemas.

    Rows come back exactly as stored: repeated deliveries, NULLs, case and
    white space are all kept; cleaning is left to the curation jobs.
    """
    txns = read_table(spark, txns_path, schemas.LEDGER_TXNS, fmt, **options)
    holders = read_table(spark, holders_path, schemas.ACCOUNT_HOLDERS, fmt, **options)
    return txns, holders


def read_named(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables (ledger_txns, account_holders, ...) from a folder."""
    return read_table(spark, table_path(tables_dir, name, fmt), schemas.TABLES[name], fmt)

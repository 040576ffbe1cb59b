"""Command line: run the full refresh or any job over a source folder.

    python -m pitwall refresh --source DIR --lake DIR --warehouse DIR
    python -m pitwall refresh --source DIR --lake DIR \\
        --jdbc-url URL --jdbc-table TABLE --jdbc-user USER --jdbc-password-env VAR
    python -m pitwall refresh --source-url URL --source-user USER --source-password-env VAR ...
    python -m pitwall run pitwall.plans.safety:driver_collision_risk_from_source \\
        --source DIR --out DIR

``run`` takes any function of ``(spark, source_dir)`` returning a DataFrame
and writes the result as Parquet.  With ``--source-url``, ``refresh`` copies the
tables that the database lists.  JDBC passwords are read from the named
environment variables and passed only as connection properties.
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import SparkSession

from pitwall.plans.zones import database_refresh, elt_end_to_end
from pitwall.sources.jdbc import FolderDatabase, JdbcDatabase, JdbcTable, ParquetTable


def _login(user: str | None, password_env: str | None) -> dict[str, str]:
    return {"user": user or "", "password": os.environ.get(password_env or "", "")}


def _warehouse(args):
    if args.jdbc_url:
        return JdbcTable(args.jdbc_url, args.jdbc_table, _login(args.jdbc_user, args.jdbc_password_env))
    return ParquetTable(args.warehouse)


def _refresh(spark: SparkSession, args):
    if args.source_url:
        database = JdbcDatabase(args.source_url, _login(args.source_user, args.source_password_env))
        return database_refresh(spark, database, args.lake, _warehouse(args), after_year=args.after_year)
    return elt_end_to_end(spark, FolderDatabase(args.source), args.lake, _warehouse(args), args.after_year)


def _job(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="source -> raw CSV -> trusted Parquet -> warehouse")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of <table>.parquet source tables")
    source.add_argument("--source-url", help="JDBC URL of the source database, without credentials")
    refresh.add_argument("--source-user")
    refresh.add_argument("--source-password-env")
    refresh.add_argument("--lake", required=True, help="root of the raw and trusted zones")
    refresh.add_argument("--warehouse", help="Parquet path of the warehouse table")
    refresh.add_argument("--jdbc-url")
    refresh.add_argument("--jdbc-table")
    refresh.add_argument("--jdbc-user")
    refresh.add_argument("--jdbc-password-env")
    refresh.add_argument("--after-year", type=int, default=2017)
    run = sub.add_parser("run", help="run one job of (spark, source_dir) and write its result")
    run.add_argument("job", help="module:function, e.g. pitwall.plans.safety:driver_collision_risk_from_source")
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True, help="Parquet output path, replaced if present")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("pitwall").getOrCreate()
    if args.command == "refresh":
        if not args.warehouse and not args.jdbc_url:
            parser.error("give --warehouse or --jdbc-url with --jdbc-table")
        _refresh(spark, args).show(100, truncate=False)
    else:
        _job(args.job)(spark, args.source).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

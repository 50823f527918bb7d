"""Load lake run and database configuration from JSON files. See the README for both formats."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from chartlake.identity.settings import load_settings
from chartlake.ingest.discovery import choose_tables
from chartlake.plans.lake_run import LakeRun
from chartlake.sources.connectors import (
    CsvTable,
    DatabaseTable,
    SourceTable,
    TypedTable,
)
from chartlake.sources.database import Database
from chartlake.sources.files import Folder
from chartlake.sources.lake import Lake
from chartlake.sources.tables import SCHEMAS


def load_run(spark: SparkSession, path: str | Path) -> LakeRun:
    """Build a :class:`LakeRun` from a JSON configuration file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return LakeRun(
        lake=Lake(spark, config["lake"], config.get("catalog_prefix", "")),
        tables=[
            table
            for source in config["sources"]
            for table in _build_source_tables(spark, source)
        ],
        as_of=(
            date.fromisoformat(config["as_of"]) if "as_of" in config else date.today()
        ),
        consent=(
            _build_consent_table(spark, config["consent"])
            if "consent" in config
            else None
        ),
        settings=load_settings(config.get("match_settings")),
    )


def load_database(spark: SparkSession, path: str | Path) -> Database:
    """Build a :class:`Database` from a JSON configuration file."""
    return _build_database(spark, json.loads(Path(path).read_text(encoding="utf-8")))


def _build_database(spark: SparkSession, config: Mapping[str, Any]) -> Database:
    """Build a :class:`Database`, expanding environment variables in properties to keep passwords out of the file."""
    properties = {
        name: os.path.expandvars(value)
        for name, value in config.get("properties", {}).items()
    }
    connections = config.get("connections", Database.connections)
    return Database(spark, config["url"], config.get("schema"), properties, connections)


def _build_source_tables(
    spark: SparkSession, source: Mapping[str, Any]
) -> list[SourceTable]:
    name = source["name"]
    main_table = source.get("main_table")
    table_configs = (
        {main_table: {}, **source.get("tables", {})} if main_table else source["tables"]
    )

    def get_options(table: str) -> dict[str, Any]:
        return {
            "ingest_mode": source.get("ingest_mode", "signature"),
            **table_configs.get(table, {}),
        }

    if source["type"] == "jdbc":
        database = _build_database(spark, source)
        selected_tables = choose_tables(
            database, name, database.describe(), main_table, table_configs
        )
        return [replace(table, **get_options(table.name)) for table in selected_tables]

    def build_file_table(table: str) -> SourceTable:
        settings = {
            "source": name,
            "name": table,
            "is_main": table == main_table,
            "path": _path(spark, source, table),
        }
        if source["type"] == "csv":
            return CsvTable(**settings | get_options(table))
        return TypedTable(file_format=source["type"], **settings | get_options(table))

    return list(map(build_file_table, table_configs))


def _path(spark: SparkSession, source: Mapping[str, Any], table: str) -> str:
    """Return the table's file path (e.g. ``patients.csv``) if it exists, otherwise the folder named after the table."""
    folder = f"{source['path']}/{table}"
    file = f"{folder}.{source['type']}"
    return file if Folder(spark, file).exists() else folder


def _build_consent_table(spark: SparkSession, config: Mapping[str, Any]) -> SourceTable:
    if "url" in config:
        database = _build_database(spark, config)
        return DatabaseTable(
            source="consent",
            name=config["table"],
            database=database,
            split_column="consent_id",
        )
    return TypedTable(
        source="consent",
        name="consent_log",
        path=config["path"],
        schema=SCHEMAS["consent_log"],
    )

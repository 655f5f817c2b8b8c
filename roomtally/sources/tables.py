"""Loading the input tables of a data folder.

The columns that a known table really has are checked against its declared schema, so
a renamed column fails the job instead of turning into nulls.  Other tables come with
Parquet's own schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.config import REQUEST_EXPORT_COLUMNS, ROSTER_COLUMNS
from roomtally.sources.requests import check_headers

# Declared schemas of the export tables, as Spark DDL.
TABLE_SCHEMAS = {
    "requests": (
        "parent_campaign_id bigint, parent_campaign_name string, request_id bigint, created_at string, "
        "writer_name string, writer_email string, addresses_count bigint, org_name string, org_id bigint, "
        "team_name string, factory_name string, factory_id bigint, source_file string"
    ),
    "address_counts": (
        "parent_campaign_id bigint, factory string, name string, total_addresses bigint, "
        "available_addresses bigint, assigned_to_orgs bigint, assigned_to_writers bigint, "
        "is_locked boolean, source_file string"
    ),
    "users": (
        "user_id bigint, name string, email string, role string, is_active boolean, organization string, "
        "created_at timestamp_ntz"
    ),
    "report_files": "path string, length bigint, modification_time timestamp_ntz",
    "report_links": "path string, file_id bigint",
    "recipients": "email string, name string, list_kind string, is_active boolean",
    "state_codes": "code string, kind string",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet`` with the column names it was stored with."""
    return spark.read.parquet(table_path(data_dir, name))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared columns and types; ``ValueError`` if columns are missing.

    Request exports must have their columns in order, in any case and with spaces around them.
    A roster needs its five required columns only; others that it lacks are null.
    """
    stored = stored_table(spark, data_dir, name)
    if name not in TABLE_SCHEMAS:
        return stored
    if name == "requests":
        check_headers(stored.columns)
        stored = stored.toDF(*REQUEST_EXPORT_COLUMNS, *stored.columns[len(REQUEST_EXPORT_COLUMNS) :])
    declared = StructType.fromDDL(TABLE_SCHEMAS[name])
    missing = [c for c in (ROSTER_COLUMNS if name == "users" else declared.names) if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
    return stored.select(
        *((F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared)
    )

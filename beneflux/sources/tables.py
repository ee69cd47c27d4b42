"""Declared schemas of the input tables and a typed Parquet reader.

Reading with a declared schema (never inference) keeps types stable from
run to run and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "staff_active": (
        "employee_id string, job_title string, status string, union_name string, uf string, "
        "state string, city string, src_file string, src_row bigint"
    ),
    "staff_vacations": "employee_id string, status string, vacation_days int, src_file string, src_row bigint",
    "staff_terminations": (
        "employee_id string, termination_date string, termination_notice string, src_file string, src_row bigint"
    ),
    "staff_hires": "employee_id string, hire_date string, job_title string, src_file string, src_row bigint",
    "staff_leave": "employee_id string, src_file string, src_row bigint",
    "rule_scope": "employee_id string, src_file string, src_row bigint",
    "union_days": "union_name string, base_days int, src_row bigint",
    "union_rates": "rate_key string, rate_text string, src_row bigint",
    "past_union_days": "period string, union_name string, base_days int, src_row bigint",
    "past_union_rates": "rate_key string, rate_text string, valid_from date, entered_on date, src_row bigint",
    "invoices": (
        "access_key string, invoice_number bigint, series int, issued_at timestamp_ntz, "
        "received_at timestamp_ntz, issuer_tax_id string, issuer_name string, recipient_tax_id string, "
        "recipient_name string, recipient_uf string, operation_nature string, invoice_total decimal(18,2)"
    ),
    "invoice_lines": (
        "access_key string, invoice_number bigint, item_number int, issuer_tax_id string, "
        "description string, category string, ncm_code string, cfop string, unit string, "
        "quantity decimal(18,4), unit_price decimal(18,6), item_total decimal(18,2)"
    ),
    "question_log": "question_id bigint, session_id bigint, asked_at timestamp_ntz, question string",
    "report_runs": (
        "run_id bigint, result_path string, modified_at timestamp_ntz, period_text string, size_bytes bigint"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).staff_active``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

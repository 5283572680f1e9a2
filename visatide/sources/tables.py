"""Schemas and readers for the source tables, each stored as ``<data_dir>/<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARSING_TASKS_SETTING = "spark.visatide.parsingTasks"

SCHEMAS = {
    "eoi_records": """
        record_id long, eoi_id long, as_at_month string, month_submitted string, visa_type string,
        occupation_group string, occupation string, eoi_status string, points string, english_score string,
        partner_skills_score string, local_study string, regional_study string, professional_year string,
        nominated_state string, loaded_at timestamp_ntz""",
    "export_requests": """
        request_id long, requested_at timestamp_ntz, occupation string, point string, nominated_state string,
        visa_type string, as_at_months array<string>""",
    "eoi_extracts": """
        extract_id long, export_id long, occupation string, as_at_month string, fetched_at timestamp_ntz,
        download_uri string, http_status int, payload string""",
    "engine_replies": "reply_id long, session_id long, kind string, received_at timestamp_ntz, body string",
    "release_archives": """
        archive_id long, feed_id long, url string, fetched_at timestamp_ntz, http_status int, error string,
        body binary""",
    "employment_rows": """
        row_id long, release_month date, state_name string, region_id long, region_name string,
        occupation_group string, obs_month date, employed long""",
    "quota_pages": """
        page_id long, run_id long, page_kind string, url string, fetched_at timestamp_ntz, http_status int,
        error string, html string""",
    "program_pages": """
        page_id long, run_id long, state string, url string, fetched_at timestamp_ntz, http_status int,
        error string, html string, reviewed_status string""",
    "state_programs": """
        state string, program string, link string, fallback_link string, default_status string, visas string""",
    "status_rules": """
        rule_id long, state string, priority int, all_of array<string>, any_of array<string>, status string""",
    "result_pages": """
        page_id long, occupation string, point string, nominated_state string, fetched_at timestamp_ntz,
        http_status int, html string""",
    "scraped_rows": "table_id long, row_idx int, is_header boolean, cells array<string>",
    "pages": "page_id long, url string, html string",
}
SCHEMAS |= {
    "open_extracts": SCHEMAS["eoi_extracts"],
    "partner_archives": SCHEMAS["release_archives"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table whose rows are expensive to parse, repartitioning it if configured."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.visatide.parsingTasks`` partitions if set; otherwise keep the scan partitioning.

    The setting is intended for local mode, where a whole table may be one input split. Rows are hash-partitioned
    by the unique ID in the first column.
    """
    num_partitions = df.sparkSession.conf.get(PARSING_TASKS_SETTING, None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df

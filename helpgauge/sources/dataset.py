"""Readers for the tables in a help-centre data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge import schemas
from helpgauge.operators.actions import to_actions


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return _read(spark, data_dir, "faq_events", schemas.EVENT)


def read_received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log that includes ingestion timestamps."""
    return _read(spark, data_dir, "faq_received_events", schemas.RECEIVED_EVENT)


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, keeping the reads and issues that have a user and a valid timestamp."""
    return to_actions(read_events(spark, data_dir))


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the CSV files pending ingestion."""
    return _read(spark, data_dir, "faq_file_lines", schemas.FILE_LINE)


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored verdicts."""
    return _read(spark, data_dir, "faq_outcomes", schemas.OUTCOME)


def read_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each user's last action, as saved by a previous deployment."""
    return _read(spark, data_dir, "faq_user_state", schemas.USER_STATE)


def read_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site-wide event log."""
    return _read(spark, data_dir, "events", schemas.SITE_EVENT)


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")

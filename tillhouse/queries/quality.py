"""Queries that detect data quality issues in messages and rows and measure their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.operators import quality
from tillhouse.operators.messages import repair_messages
from tillhouse.plans import audits
from tillhouse.plans.layers import Layers, refresh
from tillhouse.queries.inputs import Inputs
from tillhouse.schemas import POSITION_COLUMNS
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.streaming.ingest import ingest
from tillhouse.streaming.runs import CATCH_UP


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages invalid for silver and return their partition, offset, reason and size."""
    path = f"{create_scratch_dir(spark)}/quarantine"
    quarantined_df = audits.quarantine_messages(
        Inputs(spark, data_dir).messages(), path
    )
    return quarantined_df.select(
        *POSITION_COLUMNS, "reason", length("value").alias("n_bytes")
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined transactions whose only errors are in field names or quoting."""
    path = f"{create_scratch_dir(spark)}/quarantine"
    return repair_messages(
        audits.quarantine_messages(Inputs(spark, data_dir).messages(), path)
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete bronze rows and return row counts and lost sales by missing fields."""
    path = f"{create_scratch_dir(spark)}/quarantine"
    return quality.lost_sales(
        audits.quarantine_rows(Inputs(spark, data_dir).bronze(), path)
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each rule of the producer data contract."""
    return quality.count_violations(Inputs(spark, data_dir).bronze())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic through all layers, reconcile them, and return their row counts and sales."""
    topic = Inputs(spark, data_dir).topic
    layers = Layers.under(create_scratch_dir(spark))
    ingest(spark, topic, layers.bronze, CATCH_UP).awaitTermination()
    refresh(spark, layers)
    return audits.reconcile(spark, topic, layers)


def repeated_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate transactions inflate each category's total sales."""
    return quality.summarize_duplicate_sales(Inputs(spark, data_dir).bronze())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the topic, including those dropped during decoding."""
    return quality.profile_field_types(Inputs(spark, data_dir).messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each topic partition, which may indicate lost messages."""
    return quality.find_offset_gaps(Inputs(spark, data_dir).messages())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's median. Cleaning does not remove these."""
    return quality.find_price_outliers(Inputs(spark, data_dir).silver())

"""An orders domain defined entirely in config files. Copy the two JSON files to define your own."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sensorweave.series.domains import run_query_from_files

DOMAIN_FILE = Path(__file__).with_name("orders.domain.json")
QUESTION_FILE = Path(__file__).with_name("urgent_orders.question.json")


def declared_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue and returned quantity for urgent orders, by customer segment and ship year."""
    return run_query_from_files(spark, DOMAIN_FILE, QUESTION_FILE, data_dir)

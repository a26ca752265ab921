"""Validate logger readings against the sensor operating limits defined in the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.numbers import is_finite
from sensorweave.functions.times import DAY, floor_time
from sensorweave.operators.skew import salted_join
from sensorweave.plans.equipment.context import LINKS, equipment_graph, logger_series
from sensorweave.series.views import SERIES_KEY
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize

# Limits are entered manually, so allow surrounding spaces and a decimal comma.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *\z"


def operating_limits(triples: DataFrame) -> DataFrame:
    """Return the ``lower_limit`` and ``upper_limit`` for each ``sensor``. One of the two may be null.

    Accepts any literal that parses as a finite number. Uses the latest mapping run, and the stricter limit on ties.
    """
    return (
        triples.where(
            "s IS NOT NULL AND p IN ('lowerLimit', 'upperLimit') AND o_type <> 'iri'"
        )
        .where(F.col("o").rlike(NUMBER_PATTERN))
        .withColumn("number", F.expr("try_cast(replace(o, ',', '.') AS double)"))
        .where(is_finite("number"))
        .groupBy(F.col("s").alias("sensor"))
        .agg(
            F.expr(
                "max_by(number, struct(mapped_at, number)) FILTER (WHERE p = 'lowerLimit') AS lower_limit"
            ),
            F.expr(
                "max_by(number, struct(mapped_at, -number)) FILTER (WHERE p = 'upperLimit') AS upper_limit"
            ),
        )
    )


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report limit breaches per sensor, series and day: counts, maximum excess, and first and last breach times.

    Limits are inclusive. Redelivered points are not deduplicated.
    """
    links = (
        equipment_graph(spark, data_dir)
        .match(*LINKS.patterns())
        .select("sensor", *SERIES_KEY)
        .distinct()
    )
    limits = materialize(
        links.join(
            operating_limits(read_table(spark, data_dir, "limit_triples")), "sensor"
        ),
        "limits",
    )
    breach_time = "if(value < lower_limit OR value > upper_limit, timestamp, NULL)"
    return (
        salted_join(logger_series(spark, data_dir).points(), limits, SERIES_KEY)
        .groupBy(
            "sensor",
            *SERIES_KEY,
            floor_time("timestamp", DAY).alias("day_start"),
            "lower_limit",
            "upper_limit",
        )
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count_if(value < lower_limit) AS points_below"),
            F.expr("count_if(value > upper_limit) AS points_above"),
            F.expr(
                "max(greatest(lower_limit - value, value - upper_limit)) AS worst_excess"
            ),
            F.expr(f"min({breach_time}) AS first_breach"),
            F.expr(f"max({breach_time}) AS last_breach"),
        )
        .where("first_breach IS NOT NULL")
    )

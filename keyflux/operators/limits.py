"""What alert rules would have sent at other limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators.joins import apply_rules
from keyflux.operators.throttle import COOLDOWN_MS, throttle

STEPS, STEP = 4, 0.5


def limit_backtest(readings: DataFrame, rules: DataFrame, cooldown_ms: int = COOLDOWN_MS, steps: int = STEPS,
                   step: float = STEP) -> DataFrame:
    """Per active rule and limit around its ``max_temp``: breaching readings, their sensors, and the alerts sent.

    A sensor's breach of a rule sends an alert unless the last one sent is less
    than ``cooldown_ms`` old.  Rules are matched once, at the lowest limit; the
    lower limit ``min_temp`` plays no part.  Limits without a breach have zeros.
    """
    infinite = float("inf")
    tried = rules.where(F.col("active") & (F.abs("max_temp") < infinite)).select(
        "rule_id", "id_prefix", "active", F.lit(None).cast("double").alias("min_temp"), F.col("max_temp").alias("middle"),
        (F.col("max_temp") - steps * step).alias("max_temp"))
    finite = readings.where(F.abs("temperature") < infinite).select("seq", "id", "ts_ms", "temperature")
    numbers = F.sequence(F.lit(-steps), F.lit(steps))
    breached = F.filter(numbers, lambda n: F.col("temperature") > F.col("middle") + n * step)
    breaches = apply_rules(finite, tried, keep=["middle"]).withColumn("step", F.explode(breached))
    keys = ["rule_id", "step"]
    seen = breaches.groupBy(*keys, "id").count().groupBy(*keys).agg(F.sum("count").alias("readings"), F.count(F.lit(1)).alias("sensors"))
    sent = throttle(breaches.select(*keys, "id", "ts_ms", "seq"), [*keys, "id"], cooldown_ms).groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"))
    limits = tried.select("rule_id", "middle", F.explode(numbers).alias("step"))
    found = limits.join(seen, keys, "left").join(sent, keys, "left")
    return found.select(*keys, (F.col("middle") + F.col("step") * step).alias("max_temp"),
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "sensors", "alerts")])

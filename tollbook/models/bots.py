"""Bot detection from request behaviour, trained on labelled IP addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    log,
    max_by,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tollbook.functions.clock import (
    MINUTE,
    hour_of_day,
    micros,
    micros_between,
    period_index,
)
from tollbook.functions.requests import in_status_class, is_denied, is_not_found
from tollbook.functions.text import agent_product
from tollbook.models.logistic import fit_and_score
from tollbook.operators.visitors import filter_known_addresses

# User agents are client-controlled, so their products are hashed into a fixed number of features.
_PRODUCT_HASH_BUCKETS = 1024


def score_visitors(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each address's probability of being a bot. Held-out labels are returned but never used for training."""
    visitors = build_visitor_features(logs)
    numeric_cols = visitors.drop("remote_addr", "requests", "product").columns
    labelled = visitors.join(labels, "remote_addr", "left")
    scored = fit_and_score(
        labelled, when(~col("held_out"), col("is_bot")), numeric_cols, "product"
    )
    return scored.select("remote_addr", "requests", "is_bot", "held_out", "score")


def build_visitor_features(logs: DataFrame) -> DataFrame:
    """Compute each address's request count, user agent product in its busiest minute, and behavioural features.

    Some bots spoof browser user agents, so request rate, cardinalities and outcomes are measured too. All features
    use fixed-size aggregates, by minute and then by address; an address's individual requests are never collected.
    """
    outcomes = {
        "not_found": is_not_found(),
        "denied": is_denied(),
        "redirected": in_status_class(3),
        "unrouted": col("http_route").isNull(),
        "reading": col("method") == "GET",
        "posting": col("method") == "POST",
    }
    cardinality_keys = {
        "routes": xxhash64("http_route"),
        "paths": xxhash64("path"),
        "hours": hour_of_day(),
    }
    product_bucket = pmod(F.hash(agent_product()), lit(_PRODUCT_HASH_BUCKETS))
    minute_stats = (
        filter_known_addresses(logs)
        .groupBy(
            "remote_addr",
            period_index("timestamp", MINUTE),
            product_bucket.alias("product"),
        )
        .agg(
            count("*").alias("count"),
            (
                micros_between(F.min("timestamp"), F.max("timestamp")) / micros(MINUTE)
            ).alias("busy"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
            *(
                bit_or(_hash_to_bitmask(value)).alias(name)
                for name, value in cardinality_keys.items()
            ),
        )
    )
    requests = F.sum("count")
    return minute_stats.groupBy("remote_addr").agg(
        requests.alias("requests"),
        max_by("product", col("count") * _PRODUCT_HASH_BUCKETS + col("product")).alias(
            "product"
        ),
        log(requests).alias("volume"),
        log(count("*")).alias("active_minutes"),
        log(F.max("count")).alias("peak_pace"),
        sqrt(F.sum("busy") / (requests - count("*") + 1)).alias("pause"),
        *(sqrt(F.sum(name) / requests).alias(name) for name in outcomes),
        *(log(bit_count(bit_or(name))).alias(name) for name in cardinality_keys),
    )


def _hash_to_bitmask(value: Column) -> Column:
    """Map a value to one of 64 bits. The number of bits set across a group approximates its distinct count."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(value, lit(64)).cast("int")
    )

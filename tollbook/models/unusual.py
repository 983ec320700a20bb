"""Unsupervised anomaly detection for visitor behaviour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from tollbook.functions.clock import MINUTE, hour_of_day, period_index
from tollbook.functions.logic import sum_if
from tollbook.functions.text import endpoint
from tollbook.operators.rollups import sum_by
from tollbook.operators.visitors import filter_known_addresses
from tollbook.workspace import checkpoint

FACETS = ("routes", "paths", "statuses", "hours", "pace")
# Number of hash buckets per facet. This bounds the size of each visitor's distribution and caps the
# population's at about 10 MB, regardless of path cardinality.
_HASH_BUCKETS = 2**16
# Visitors are compared within volume bands of 1, 2 to 3, 4 to 7 requests and so on. The last band is unbounded.
_LAST_BAND = 6
# Floor on the standard deviation, so tiny differences in a low-variance band do not produce large scores.
_MIN_SPREAD = 0.05


def score_visitor_anomalies(logs: DataFrame) -> DataFrame:
    """Return per-facet anomaly scores, an overall `score` and the top facet (`reason`) for each address.

    Each facet measures the divergence of the visitor's distribution from the population's. Small samples always
    diverge, so this is converted to a z-score among visitors of similar volume and clipped below at 0. The
    overall score is the L2 norm of those z-scores, and is 0 if no facet is above its band's mean.
    """
    band = least(floor(log2("requests")), lit(_LAST_BAND))
    visitors = checkpoint(_compute_kl_divergences(logs).withColumn("band", band))
    band_stats = visitors.groupBy("band").agg(
        *(avg(facet).alias(f"usual_{facet}") for facet in FACETS),
        *(
            greatest(stddev_pop(facet), lit(_MIN_SPREAD)).alias(f"spread_{facet}")
            for facet in FACETS
        ),
    )
    z_scores = {
        facet: greatest(
            (col(facet) - col(f"usual_{facet}")) / col(f"spread_{facet}"), lit(0.0)
        )
        for facet in FACETS
    }
    top_facet = greatest(
        *(
            struct(col(facet).alias("excess"), lit(facet).alias("name"))
            for facet in FACETS
        )
    )
    return (
        visitors.join(broadcast(band_stats), "band")
        .withColumns(z_scores)
        .select("remote_addr", "requests", *FACETS)
        .withColumn("score", sqrt(sum(col(facet) ** 2 for facet in FACETS)))
        .withColumn("reason", when(col("score") > 0, top_facet["name"]))
    )


def _compute_kl_divergences(logs: DataFrame) -> DataFrame:
    """Return each address's request count and per-facet Kullback-Leibler divergence from the baseline distribution.

    Each visitor contributes log-scaled counts to the baseline, so a high-volume abuser cannot dominate it.
    """
    counts = checkpoint(_count_requests_by_facet(logs))
    baseline = (
        counts.groupBy("facet", "slot")
        .agg(F.sum(log1p("count")).alias("mass"))
        .withColumn(
            "normal_share",
            col("mass") / F.sum("mass").over(Window.partitionBy("facet")),
        )
    )
    request_count = sum_if("count", col("facet") == 0)
    divergences = [
        (
            sum_if("surprise", col("facet") == index) / request_count
            - log(request_count)
        ).alias(facet)
        for index, facet in enumerate(FACETS)
    ]
    return (
        counts.join(broadcast(baseline), ["facet", "slot"])
        .withColumn("surprise", col("count") * log(col("count") / col("normal_share")))
        .groupBy("remote_addr")
        .agg(request_count.alias("requests"), *divergences)
    )


def _count_requests_by_facet(logs: DataFrame) -> DataFrame:
    """Count requests per address, facet (its index in `FACETS`) and bucket (`slot`)."""
    requests = filter_known_addresses(logs)
    facet_columns = ("http_route", endpoint(), "status_code", hour_of_day())
    buckets = array(
        *(pmod(xxhash64(column), lit(_HASH_BUCKETS)) for column in facet_columns)
    )
    by_value = requests.select(
        "remote_addr", posexplode(buckets).alias("facet", "slot"), lit(1).alias("count")
    )
    by_rate = (
        requests.groupBy("remote_addr", period_index("timestamp", MINUTE))
        .count()
        .withColumns({"facet": lit(FACETS.index("pace")), "slot": floor(log2("count"))})
    )
    return sum_by(
        by_value.unionByName(by_rate.select(*by_value.columns)),
        ["remote_addr", "facet", "slot"],
    )

"""Behavioural customer segments: k-means on MLlib and business names for clusters.

Clustering runs on standardized behaviour (median-filled), without the
churn label.  Names come from the cluster centres, a table of k rows: each
name goes to the best cluster still unnamed, in a fixed order, so repeated
runs get stable business names.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import retention_tactic
from churnscope.operators.selection import exact_quantiles

CLUSTER_FEATURES = [
    "tenure_months",
    "monthly_charges",
    "num_support_calls",
    "days_since_last_activity",
    "num_logins_30d",
    "nps_score",
    "engagement_score",
]


def _name_order(centres: dict[int, dict[str, float]]) -> dict[int, str]:
    """Assign names to cluster ids from per-cluster standardized means.

    Each rule picks, among ids still unnamed, the best score; ties go to the
    smaller id.  Missing means count as 0 (the overall mean).
    """

    def v(cid: int, name: str) -> float:
        value = centres[cid].get(name)
        return 0.0 if value is None else float(value)

    rules = [
        ("At-Risk Churners", lambda c: v(c, "num_support_calls") + v(c, "days_since_last_activity") - v(c, "nps_score"), True),
        ("High-Value Loyal", lambda c: v(c, "tenure_months") + v(c, "monthly_charges"), True),
        ("Low Engagement", lambda c: v(c, "engagement_score"), False),
        ("New Customers", lambda c: v(c, "tenure_months"), False),
    ]
    free = sorted(centres)
    names: dict[int, str] = {}
    for label, score, highest in rules:
        if not free:
            break
        best = sorted(free, key=lambda c: ((-score(c)) if highest else score(c), c))[0]
        names[best] = label
        free.remove(best)
    if free:
        names[free[0]] = "Price Sensitive"
    return names


def standardized(df: DataFrame, features: list[str]) -> DataFrame:
    """Median-filled, then standardized to mean 0 and population deviation 1."""
    medians = exact_quantiles(df, features)
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c))) for c in features})
    moments = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return filled.withColumns(
        {
            c: (F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"] or 1.0)
            for c in features
        }
    )


def segment_customers(engineered: DataFrame, n_clusters: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Cluster customers and name the clusters.

    Returns the assignments (customer_id, segment_id, segment_label,
    retention_tactic) and the centres table (segment_id, label, one column
    per standardized feature).
    """
    spark = engineered.sparkSession
    z = standardized(engineered.select("customer_id", *CLUSTER_FEATURES), CLUSTER_FEATURES)
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features").transform(z)
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-6, initMode="k-means||").fit(vec)
    centres = {i: dict(zip(CLUSTER_FEATURES, [float(x) for x in c])) for i, c in enumerate(model.clusterCenters())}
    names = _name_order(centres) if n_clusters == 5 else {i: f"Segment {i}" for i in centres}
    names_df = spark.createDataFrame(
        [(i, names.get(i, f"Segment {i}"), *[centres[i][f] for f in CLUSTER_FEATURES]) for i in sorted(centres)],
        "segment_id int, segment_label string, " + ", ".join(f"{f} double" for f in CLUSTER_FEATURES),
    )
    assigned = model.transform(vec).select("customer_id", F.col("prediction").cast("int").alias("segment_id"))
    labelled = assigned.join(F.broadcast(names_df.select("segment_id", "segment_label")), "segment_id")
    return (
        labelled.select("customer_id", "segment_id", "segment_label", retention_tactic(F.col("segment_label")).alias("retention_tactic")),
        names_df,
    )


LABEL_FEATURES = [
    "tenure_months",
    "monthly_charges",
    "num_support_calls",
    "days_since_last_activity",
    "nps_score",
    "engagement_score",
]


def label_segments(segments: DataFrame, engineered: DataFrame, named: int = 5) -> DataFrame:
    """Name stored segment ids from their members' standardized behaviour.

    The ``named`` ids with the most members get business names; any other id
    is 'Segment <id>' without a tactic.  The per-id means form a table with
    one row per segment id.
    """
    spark: SparkSession = engineered.sparkSession
    joined = segments.select("customer_id", "segment_id").join(engineered.select("customer_id", *LABEL_FEATURES), "customer_id")
    moments = joined.agg(
        *[F.avg(c).alias(f"m_{c}") for c in LABEL_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in LABEL_FEATURES]
    ).first()
    zs = {
        c: (F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"] or 1.0)
        for c in LABEL_FEATURES
    }
    per_id = joined.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("n_customers"), *[F.avg(expr).alias(c) for c, expr in zs.items()]
    ).collect()
    ranked = sorted(per_id, key=lambda r: (-r.n_customers, r.segment_id))
    top = {r.segment_id: {c: r[c] for c in LABEL_FEATURES} for r in ranked[:named]}
    names = _name_order(top)
    rows = [
        (r.segment_id, r.n_customers, names.get(r.segment_id, f"Segment {r.segment_id}"))
        for r in per_id
    ]
    out = spark.createDataFrame(rows, "segment_id int, n_customers bigint, segment_label string")
    return out.select(
        "segment_id", "n_customers", "segment_label", retention_tactic(F.col("segment_label")).alias("retention_tactic")
    ).orderBy("segment_id")


"""Learned scores and segments built with Spark ML and DataFrame aggregation.

Training data are derived from the facts by Spark; models are Spark ML
estimators, so fitting is distributed; scoring is a DataFrame transform over
every row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.channels import returns_lines, sales_lines
from martlet.plans.customers import RFM_AS_OF, customer_rfm
from martlet.plans.reports import with_date, zero
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources

# --- customer segments --------------------------------------------------------------

SEGMENT_FEATURES = ("x1", "x2", "x3")


def segment_features(src: Sources, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency in years, log frequency and log spend (hundreds) per buying customer."""
    rfm = customer_rfm(src, as_of)
    return rfm.select(
        "customer_sk",
        (F.col("recency_days") / F.lit(365.0)).alias("x1"),
        F.log1p(F.col("frequency").cast("double")).alias("x2"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0)) / F.lit(100.0)).alias("x3"),
    )


def _distance_to(centre) -> F.Column:
    return F.sqrt(sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SEGMENT_FEATURES, centre)))


def _nearest(centres) -> F.Column:
    """Index of the nearest centre (ties to the lower index), as a column expression."""
    dists = [_distance_to(c) for c in centres]
    best, best_d = F.lit(0), dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def customer_segments_kmeans(src: Sources, k: int = 5, seed: int = 11) -> DataFrame:
    """Five behaviour segments from Lloyd iterations run to a fixed point.

    Spark ML's k-means|| picks the starting centres; the rounds then assign
    each customer to its nearest centre and move each centre to its members'
    mean until no customer changes segment, so every customer is nearest its own centre.
    A segment left empty is re-seeded with the customer farthest from its
    centre. Each round is one aggregation; only the k centres reach the driver.
    """
    feats = checkpointed(segment_features(src))
    n = feats.count()
    if n == 0:
        return feats.sparkSession.createDataFrame([], "customer_sk bigint, segment int, distance double")
    k = min(k, n)
    kinds = feats.groupBy(*SEGMENT_FEATURES).agg(F.count(F.lit(1)).alias("n")).limit(k).collect()
    if len(kinds) < k:
        return _segments_of_equals(feats, kinds, k)
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=20).fit(vec)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    while True:
        assigned = feats.withColumn("segment", _nearest(centres))
        rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
        means = {r["segment"]: tuple(r[c] for c in SEGMENT_FEATURES) for r in rows}
        if len(means) < k:
            far = (
                assigned.withColumn("d", _distance_to_assigned(centres))
                .orderBy(F.desc("d"), F.asc("customer_sk")).first()
            )
            empty = min(set(range(k)) - set(means))
            means[empty] = tuple(far[c] for c in SEGMENT_FEATURES)
        new = [means.get(i, centres[i]) for i in range(k)]
        settled = new == centres or feats.where(_nearest(centres) != _nearest(new)).isEmpty()
        centres = new
        if settled:
            break
    final = feats.withColumn("segment", _nearest(centres))
    return final.select(
        "customer_sk", F.col("segment").cast("int").alias("segment"),
        _distance_to_assigned(centres).alias("distance"),
    )


def _segments_of_equals(feats: DataFrame, kinds: list, k: int) -> DataFrame:
    """``k`` segments of customers that have fewer than ``k`` different feature rows.

    Each row of ``kinds`` is one segment. The first customers of the largest
    ones take the segments that are left, one each, so that none is empty.
    """
    segment = F.lit(0)
    for i, kind in enumerate(kinds):
        segment = F.when(reduce(lambda x, y: x & y, [F.col(c) == F.lit(kind[c]) for c in SEGMENT_FEATURES]), i).otherwise(segment)
    placed = feats.select("customer_sk", segment.alias("segment"))
    spare, left = k - len(kinds), []
    for i in sorted(range(len(kinds)), key=lambda i: -kinds[i]["n"]):
        take = min(spare - len(left), kinds[i]["n"] - 1)
        left += [r[0] for r in placed.where(F.col("segment") == i).orderBy("customer_sk").limit(take).collect()] if take else []
    for i, customer in enumerate(left):
        placed = placed.withColumn("segment", F.when(F.col("customer_sk") == customer, len(kinds) + i).otherwise(F.col("segment")))
    return placed.select("customer_sk", F.col("segment").cast("int").alias("segment"), F.lit(0.0).alias("distance"))


def _distance_to_assigned(centres) -> F.Column:
    expr = None
    for i, c in enumerate(centres):
        expr = F.when(F.col("segment") == i, _distance_to(c)) if expr is None else expr.when(
            F.col("segment") == i, _distance_to(c))
    return expr


# --- churn -------------------------------------------------------------------------------

CHURN_WINDOW_DAYS = 180


def _activity(src: Sources) -> DataFrame:
    return with_date(sales_lines(src, ["buyer_sk", "number", "ext_sales_price", "sold_date_sk"]), src,
                     "sold_date_sk").where(F.col("buyer_sk").isNotNull()).withColumnRenamed("buyer_sk", "customer_sk")


def _activity_features(activity: DataFrame, as_of: dt.date) -> DataFrame:
    before = activity.where(F.col("date") < F.lit(as_of))
    return before.groupBy("customer_sk").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("double").alias("recency_days"),
        F.datediff(F.lit(as_of), F.min("date")).cast("double").alias("tenure_days"),
        F.countDistinct("channel", "number").cast("double").alias("orders"),
        F.sum(F.coalesce("ext_sales_price", zero())).cast("double").alias("spend"),
        F.countDistinct("channel").cast("double").alias("channels"),
    )


CHURN_INPUTS = ("recency_days", "tenure_days", "orders", "spend", "channels")


def customer_churn_score(src: Sources, train_as_of: dt.date | None = None,
                         score_as_of: dt.date | None = None, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Chance that a customer buys nothing in the next ``window_days``, learned from history.

    Training: features from activity before ``train_as_of``; label 1 when the
    customer made no purchase in the following window. Scoring: the same
    features as of ``score_as_of`` for every customer who has bought before it.
    By default that is the day after the newest sale, and training ends one
    window earlier. Without sales before that, there is nothing to learn from
    and scores are null.
    """
    activity = _activity(src)
    if score_as_of is None:
        newest = activity.agg(F.max("date")).first()[0]
        score_as_of = newest + dt.timedelta(days=1) if newest else RFM_AS_OF
    train_as_of = train_as_of or score_as_of - dt.timedelta(days=window_days)
    train_x = _activity_features(activity, train_as_of)
    later = activity.where(
        (F.col("date") >= F.lit(train_as_of)) & (F.col("date") < F.date_add(F.lit(train_as_of), window_days))
    ).select("customer_sk").distinct().withColumn("bought", F.lit(1))
    train = train_x.join(later, "customer_sk", "left").withColumn(
        "label", F.when(F.col("bought").isNull(), 1.0).otherwise(0.0)
    )
    assembler = VectorAssembler(inputCols=[*CHURN_INPUTS], outputCol="features")
    features = _activity_features(activity, score_as_of)
    if train.isEmpty():
        return features.select("customer_sk", F.col("recency_days").cast("int").alias("recency_days"), F.col("orders").cast("long").alias("orders"), "spend", F.lit(None).cast("double").alias("churn_score"))
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(features)
    return scored.select(
        "customer_sk", F.col("recency_days").cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("orders"), F.col("spend").alias("spend"),
        vector_to_array("probability")[1].alias("churn_score"),
    )


# --- return propensity ------------------------------------------------------------------

def _sale_lines_labelled(src: Sources) -> DataFrame:
    sales = sales_lines(src, ["item_sk", "number", "quantity", "sales_price", "ext_sales_price", "sold_date_sk"])
    returned = returns_lines(src, ["item_sk", "number"]).dropDuplicates().withColumn("returned", F.lit(1.0))
    item = src["item"].select(F.col("i_item_sk").alias("item_sk"), F.lower(F.trim("i_category")).alias("category"),
                              F.col("i_current_price").cast("double").alias("current_price"))
    labelled = sales.join(returned, ["channel", "item_sk", "number"], "left").join(item, "item_sk", "left")
    return labelled.select(
        "channel", "item_sk", "number", "sold_date_sk",
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.col("sales_price").cast("double"), F.lit(0.0)).alias("sales_price"),
        F.coalesce(F.col("ext_sales_price").cast("double"), F.lit(0.0)).alias("ext_sales_price"),
        F.coalesce("current_price", F.lit(0.0)).alias("current_price"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("returned", F.lit(0.0)).alias("label"),
    )


def return_propensity_model(src: Sources, train_before_sk: int | None = None) -> DataFrame:
    """Each sale line's learned chance of being returned.

    Trained on sale lines sold before ``train_before_sk`` (default: the
    earliest two thirds of the sold-date range), labelled by whether a return
    of the same channel, item and number exists; every sale line is scored.
    Without earlier lines there is nothing to learn from and chances are null.
    """
    lines = checkpointed(_sale_lines_labelled(src))
    if train_before_sk is None:
        lo, hi = lines.agg(F.min(F.when(F.col("sold_date_sk") > 0, F.col("sold_date_sk"))),
                           F.max("sold_date_sk")).first()
        train_before_sk = (lo + (hi - lo) * 2 // 3) if lo is not None and hi is not None else 0
    train = lines.where(F.col("sold_date_sk") < F.lit(train_before_sk))
    if train.isEmpty():
        return lines.select("channel", "item_sk", "number", "sold_date_sk", F.col("label").cast("int").alias("returned"), F.lit(None).cast("double").alias("return_probability"))
    stages = [
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "category_ix"], outputCols=["channel_oh", "category_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["channel_oh", "category_oh", "quantity", "sales_price", "ext_sales_price",
                                   "current_price"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(lines).select(
        "channel", "item_sk", "number", "sold_date_sk", F.col("label").cast("int").alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
    )


# --- weekly demand ------------------------------------------------------------------------

def weekly_demand_forecast(src: Sources, horizon: int = 4) -> DataFrame:
    """Units per item for each of the next ``horizon`` weeks from a least-squares trend.

    Weekly units over all channels (weeks without sales count as zero) are fit
    per item with ``units = a + b * week`` over all weeks since the first sale; the closed-form fit needs only per-item sums, so it is one
    aggregation. Forecasts are clipped at zero.
    """
    lines = sales_lines(src, ["item_sk", "quantity", "sold_date_sk"])
    dd = src["date_dim"].select(F.col("d_date_sk").alias("__sk"), F.col("d_week_seq").alias("week"),
                                F.col("d_date").alias("date"))
    weekly = lines.join(F.broadcast(dd), lines["sold_date_sk"] == dd["__sk"], "inner").groupBy("item_sk", "week").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units")
    )
    first_week, last_week = weekly.agg(F.min("week"), F.max("week")).first()
    if last_week is None:
        return src.spark.createDataFrame([], "item_sk bigint, week_start date, horizon int, forecast_units double")
    recent = weekly.withColumn("x", (F.col("week") - first_week).cast("double"))
    weeks = last_week - first_week + 1
    m = float(weeks)
    sx = sum(range(weeks))
    sxx = sum(i * i for i in range(weeks))
    fit = recent.groupBy("item_sk").agg(F.sum("units").alias("sy"), F.sum(F.col("x") * F.col("units")).alias("sxy"))
    denom = max(m * sxx - sx * sx, 1.0)  # a single week has no trend
    slope = (F.lit(m) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(float(denom))
    intercept = (F.col("sy") - slope * F.lit(float(sx))) / F.lit(m)
    fit = fit.select("item_sk", intercept.alias("a"), slope.alias("b"))
    week_start = F.broadcast(dd.groupBy("week").agg(F.min("date").alias("week_start")))
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "week", F.col("horizon") + F.lit(last_week)
    )
    out = ahead.join(week_start, "week", "left")
    x = F.col("week") - F.lit(first_week)
    return out.select(
        "item_sk", "week_start", F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * x.cast("double")).alias("forecast_units"),
    )

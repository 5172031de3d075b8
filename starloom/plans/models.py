"""Learned checks on sales: unusual sales and missing payment modes.

Both models are built from Spark aggregations, so training is a few shuffles
with map-side combining and scoring is joins against per-key statistics.  Those
are written first: such a join can be split at a hot customer or product.

* anomaly scores compare each fact sale with robust per-product statistics
  (median and median absolute deviation of unit price and quantity) and
  per-customer statistics of the log amount;
* the payment-mode model is a naive Bayes over customer, product, amount
  bucket, weekday and month, fitted from counts with m-estimate smoothing
  (evidence shrunk toward each value's overall frequency, so features that
  say nothing about the mode leave the prior in charge).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.session import written
from starloom.plans.star import history_of
from starloom.plans.validation import bronze_of

MAD_SCALE = 1.4826      # makes the MAD of normal data estimate its standard deviation
ANOMALY_THRESHOLD = 3.5


def _robust(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Per-key median and MAD of each value (approximate, rank error 1/10000)."""
    med = written(df.groupBy(key).agg(*[F.percentile_approx(v, 0.5, 10000).alias(f"{name}_med")
                                        for name, v in values.items()]), "medians")
    dev = (df.join(med, key).groupBy(key)
           .agg(*[F.percentile_approx(F.abs(v - F.col(f"{name}_med")), 0.5, 10000)
                  .alias(f"{name}_mad") for name, v in values.items()]))
    return written(med.join(dev, key), "spreads")


def _z(value, med: str, mad: str, floor):
    return (value - F.col(med)) / (F.lit(MAD_SCALE) * F.col(mad) + floor)


def anomaly_scores(fact: DataFrame) -> DataFrame:
    """Robust z-scores of each sale's unit price, quantity and amount."""
    price = F.col("unit_price").cast("double")
    qty = F.col("quantity").cast("double")
    log_amount = F.log1p(F.abs(F.col("total_amount").cast("double")))
    x = fact.select("sales_trans_key", "transaction_id", "customer_id", "product_id",
                    "quantity", "unit_price", "total_amount",
                    price.alias("_price"), qty.alias("_qty"), log_amount.alias("_lamt"))
    by_product = _robust(x, "product_id", {"price": F.col("_price"), "qty": F.col("_qty")})
    by_customer = _robust(x, "customer_id", {"amt": F.col("_lamt")})
    s = x.join(by_product, "product_id").join(by_customer, "customer_id")
    price_z = _z(F.col("_price"), "price_med", "price_mad", F.abs(F.col("price_med")) * 0.01 + 0.01)
    qty_z = _z(F.col("_qty"), "qty_med", "qty_mad", F.lit(1.0))
    amt_z = _z(F.col("_lamt"), "amt_med", "amt_mad", F.lit(0.1))
    s = s.select("transaction_id", "sales_trans_key", "customer_id", "product_id", "quantity",
                 "unit_price", "total_amount", price_z.alias("price_z"),
                 qty_z.alias("quantity_z"), amt_z.alias("amount_z"))
    score = F.greatest(F.abs("price_z"), F.abs("quantity_z"), F.abs("amount_z"))
    mismatch = F.col("total_amount") != F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (s.withColumn("score", score)
            .withColumn("amount_mismatch", mismatch)
            .withColumn("is_anomaly", (F.col("score") > ANOMALY_THRESHOLD) | F.col("amount_mismatch")))


def sales_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sale of the merged fact scored against learned product and customer patterns."""
    return anomaly_scores(history_of(spark, sf_dir).fact())


# --------------------------------------------------------------- payment mode
FEATURES = ("customer_id", "product_id", "amount_bucket", "weekday", "month")
# Features with few values whatever the data: NUMERIC(10,2) has 27 powers of two.
SMALL_FEATURES = ("amount_bucket", "weekday", "month")
# m-estimate weight: each feature value's evidence is shrunk toward how often
# the value occurs overall, as if seen this many extra times.
M_ESTIMATE = 20.0


def payment_features(lines: DataFrame) -> DataFrame:
    """Model inputs of typed sales rows: ids, a log2 amount bucket, weekday, month,
    and the canonical label (trimmed, upper case; null when not delivered)."""
    label = F.upper(F.trim(F.col("payment_mode")))
    return lines.select(
        "*",
        F.floor(F.log2(F.abs(F.col("total_amount").cast("double")) + 1)).cast("string")
        .alias("amount_bucket"),
        F.dayofweek("transaction_date").cast("string").alias("weekday"),
        F.month("transaction_date").cast("string").alias("month"),
        F.when(label != "", label).alias("label"))


@dataclass
class PaymentModel:
    priors: dict[str, int]  # canonical mode -> training lines (a small list)
    counts: DataFrame       # feature, value, counts (map mode -> n), total

    @property
    def labels(self) -> list[str]:
        return sorted(self.priors)


def fit_payment_model(train: DataFrame) -> PaymentModel:
    """Counts of each feature value per payment mode, and the mode priors."""
    train = train.filter(F.col("label").isNotNull())
    priors = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                      for f in FEATURES])
    counts = (train.select("label", F.explode(pairs).alias("p"))
              .groupBy("p.feature", "p.value", "label").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("feature", "value")
              .agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"),
                   F.sum("n").alias("total")))
    return PaymentModel(priors, written(counts, "mode-counts"))


def _with_evidence(model: PaymentModel, rows: DataFrame) -> DataFrame:
    """Add each feature value's counts.  The few values of small features are broadcast."""
    for f in FEATURES:
        found = (model.counts.filter((F.col("feature") == f) & F.col("value").isNotNull())
                 .select(F.col("value").alias(f), F.col("counts").alias(f"_counts_{f}"),
                         F.col("total").alias(f"_total_{f}")))
        rows = rows.join(F.broadcast(found) if f in SMALL_FEATURES else found, f, "left")
    return rows


def _mode_scores(model: PaymentModel, m: float | None) -> Column:
    """Log posterior of each mode, up to a constant, in the order of ``model.labels``.

    P(value | mode) is an m-estimate; a value never seen in training carries no
    evidence and adds nothing for any mode.
    """
    lines = sum(model.priors.values())
    scores = []
    for label in model.labels:
        n = model.priors[label]
        score = F.lit(math.log(n / lines))
        for f in FEATURES if m is not None else ():
            seen = F.coalesce(F.col(f"_counts_{f}")[label], F.lit(0))
            term = F.log((seen + F.lit(m) * F.col(f"_total_{f}") / F.lit(lines)) / F.lit(n + m))
            score = score + F.coalesce(term, F.lit(0.0))
        scores.append(score)
    return F.array(*scores)


def _best_mode(model: PaymentModel, scores: Column) -> Column:
    """The mode with the highest score, the first by name among equals."""
    place = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.element_at(F.array(*[F.lit(label) for label in model.labels]), place)


def predict_payment_mode(model: PaymentModel, rows: DataFrame, columns: list[str],
                         m: float | None = M_ESTIMATE) -> DataFrame:
    """``columns`` of each row with its most probable payment mode and that mode's
    posterior probability.

    ``m`` is the m-estimate weight; None ignores the features and predicts
    from the mode priors alone.
    """
    if not model.labels:
        return rows.select(*columns, F.lit(None).cast("string").alias("predicted_mode"),
                           F.lit(None).cast("double").alias("confidence"))
    scored = _with_evidence(model, rows).select(*columns, _mode_scores(model, m).alias("_scores"))
    scores = F.col("_scores")
    odds = F.aggregate(scores, F.lit(0.0), lambda t, s: t + F.exp(s - F.array_max(scores)))
    return scored.select(*columns, _best_mode(model, scores).alias("predicted_mode"),
                         (1 / odds).alias("confidence"))


def delivered_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid delivered sales lines (each stored line once) with model features."""
    lines = bronze_of(spark, sf_dir).each_line_once(M.SALES).filter(F.col("error_code").isNull())
    return payment_features(lines.select("file_id", "line_no", *M.SALES.names))


CANDIDATE_WEIGHTS = (5.0, 20.0, 100.0, 500.0, None)


def _holdout(lines: DataFrame, share: int, salt: str = "holdout"):
    """Labelled lines split by a salted hash of (file_id, line_no): one in
    ``share`` held out.  Different salts give independent splits."""
    known = lines.filter(F.col("label").isNotNull())
    bucket = F.abs(F.xxhash64(F.lit(salt), "file_id", "line_no")) % share
    return known.filter(bucket != 0), known.filter(bucket == 0)


def _accuracies(model: PaymentModel, test: DataFrame, weights) -> list[float]:
    """Share of the test lines that each weight predicts right, from one pass."""
    scored = _with_evidence(model, test).select(
        "label", *[_mode_scores(model, m).alias(f"_scores{i}") for i, m in enumerate(weights)])
    right = [F.avg((_best_mode(model, F.col(f"_scores{i}")) == F.col("label")).cast("int"))
             for i in range(len(weights))]
    return [share or 0.0 for share in scored.agg(*right).first()]


def choose_weight(lines: DataFrame, share: int = 5):
    """The m-estimate weight (or None: priors only) with the best held-out accuracy.

    One in ``share`` labelled lines (by a hash of file and line) is held out;
    the counts are fitted once on the rest and every candidate is scored.
    """
    train, test = _holdout(lines, share, salt="weight")
    model = fit_payment_model(train)
    if not model.labels:
        return None
    scores = dict(zip(CANDIDATE_WEIGHTS, _accuracies(model, test, CANDIDATE_WEIGHTS)))
    return max(CANDIDATE_WEIGHTS, key=lambda m: (scores[m], m is None))


def payment_mode_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted payment mode of every valid sale delivered without one.

    The smoothing weight is chosen on held-out labelled lines; the model that
    predicts is then fitted on all labelled lines.  The lines are written first, as
    each of these steps reads them.
    """
    lines = written(delivered_sales(spark, sf_dir).select(
        "file_id", "line_no", "transaction_id", "customer_id", "product_id", "total_amount", "payment_mode",
        "amount_bucket", "weekday", "month", "label"), "delivered-sales")
    weight = choose_weight(lines)
    model = fit_payment_model(lines)
    targets = lines.filter(F.col("payment_mode").isNull())
    return predict_payment_mode(model, targets, ["file_id", "line_no", "transaction_id",
                                                 "customer_id", "product_id", "total_amount"],
                                weight)


def evaluate_payment_model(lines: DataFrame, holdout_share: int = 5) -> dict:
    """Held-out accuracy of the chosen model against always guessing the most
    common mode.

    Labelled lines are split by a hash of (file_id, line_no): one in
    ``holdout_share`` is held out; the weight is chosen within the rest, and
    the model fitted on the rest is scored on the held-out lines.
    """
    train, test = _holdout(lines, holdout_share)
    weight = choose_weight(train)
    model = fit_payment_model(train)
    n = test.count()
    top = max(model.priors, key=model.priors.get, default=None)
    base = test.filter(F.col("label") == F.lit(top)).count()
    return {"n": n, "weight": weight,
            "accuracy": _accuracies(model, test, [weight])[0] if n and top else None,
            "baseline": base / n if n else None}

"""Evaluation of the production risk scorer against the fraud labels.

All jobs read the scorer log (one row per transaction and model version, repeats removed)
joined to each transaction's label, and compute per model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import utc_date
from txrisk.operators import metrics
from txrisk.operators.calibration import isotonic
from txrisk.plans.common import scored_labelled

MODEL = ["model_version"]

# Shared DuckDB prelude: labels per transaction and the de-duplicated, labelled scorer log.
SCORED_SQL = """
WITH pay AS (
  SELECT transaction_id, arg_min(is_fraud, ingested_at) AS is_fraud
  FROM payments GROUP BY transaction_id
), rs AS (
  SELECT DISTINCT transaction_id, model_version, score FROM risk_scores WHERE score IS NOT NULL
), s AS (
  SELECT rs.transaction_id, rs.model_version, rs.score, pay.is_fraud
  FROM rs JOIN pay USING (transaction_id)
)"""

THRESHOLD_CURVE_SQL = SCORED_SQL + """
, pts AS (
  SELECT model_version, score AS threshold,
         count(*) FILTER (WHERE is_fraud = 1) AS pos_at,
         count(*) FILTER (WHERE is_fraud <> 1) AS neg_at
  FROM s GROUP BY 1, 2
), cum AS (
  SELECT *, sum(pos_at) OVER w AS tp, sum(neg_at) OVER w AS fp,
         sum(pos_at) OVER (PARTITION BY model_version) AS p_all,
         sum(neg_at) OVER (PARTITION BY model_version) AS n_all
  FROM pts
  WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision,
       CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS recall,
       CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr
FROM cum
"""

# The rate at a score is the greatest, over all starts up to it, of the least mean label from that
# start to any end from the score on.
CALIBRATE_SCORES_SQL = SCORED_SQL + """
, pts AS (
  SELECT model_version, score, count(*) AS n, sum(is_fraud) AS n_fraud,
         row_number() OVER (PARTITION BY model_version ORDER BY score) AS i,
         sum(count(*)) OVER w AS rows_to, sum(sum(is_fraud)) OVER w AS fraud_to
  FROM s GROUP BY model_version, score WINDOW w AS (PARTITION BY model_version ORDER BY score)
), least_mean AS (
  SELECT a.model_version, b.i,
         min((b.fraud_to - a.fraud_to + a.n_fraud) / (b.rows_to - a.rows_to + a.n))
           OVER (PARTITION BY a.model_version, a.i ORDER BY b.i DESC) AS mean_label
  FROM pts a JOIN pts b ON a.model_version = b.model_version AND a.i <= b.i
)
SELECT model_version, score, n, CAST(n_fraud AS BIGINT) AS n_fraud, max(mean_label) AS probability
FROM pts JOIN least_mean USING (model_version, i) GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = SCORED_SQL + """
SELECT model_version,
       count(*) FILTER (WHERE score > 0.5 AND is_fraud = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND is_fraud <> 1) AS fp,
       count(*) FILTER (WHERE NOT score > 0.5 AND is_fraud = 1) AS fn,
       count(*) FILTER (WHERE NOT score > 0.5 AND is_fraud <> 1) AS tn
FROM s GROUP BY model_version
"""

LOG_LOSS_SQL = SCORED_SQL + """
SELECT model_version, count(*) AS n,
       avg(-(is_fraud * ln(least(greatest(score, 1e-15), 1 - 1e-15))
             + (1 - is_fraud) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM s GROUP BY model_version
"""

_CURVE_AREAS_SQL = """
, pts AS (
  SELECT model_version, score AS t,
         count(*) FILTER (WHERE is_fraud = 1) AS pos_at,
         count(*) FILTER (WHERE is_fraud <> 1) AS neg_at
  FROM s GROUP BY 1, 2
), cum AS (
  SELECT *, sum(pos_at) OVER w AS tp, sum(neg_at) OVER w AS fp,
         sum(pos_at) OVER (PARTITION BY model_version) AS p_all,
         sum(neg_at) OVER (PARTITION BY model_version) AS n_all
  FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY t DESC ROWS UNBOUNDED PRECEDING)
), pts2 AS (
  SELECT *, tp - pos_at AS ptp, fp - neg_at AS pfp,
         CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS rec,
         CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr,
         tp / (tp + fp) AS prec
  FROM cum
), areas AS (
  SELECT model_version, max(p_all + n_all) AS n, max(p_all) AS positives, max(n_all) AS negatives,
         sum((rec - CASE WHEN p_all = 0 THEN 0.0 ELSE ptp / p_all END)
             * (prec + CASE WHEN ptp + pfp > 0 THEN ptp / (ptp + pfp) ELSE prec END) / 2) AS pr,
         sum((fpr - CASE WHEN n_all = 0 THEN 0.0 ELSE pfp / n_all END)
             * (rec + CASE WHEN p_all = 0 THEN 0.0 ELSE ptp / p_all END) / 2) AS roc,
         coalesce(max(rec) FILTER (WHERE fpr <= 0.01), 0.0) AS recall_at_fpr_01
  FROM pts2 GROUP BY model_version
)"""

EVALUATE_SCORER_SQL = SCORED_SQL + _CURVE_AREAS_SQL + """
, conf AS (
  SELECT model_version,
         count(*) FILTER (WHERE score > 0.5 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5 AND is_fraud <> 1) AS fp,
         count(*) FILTER (WHERE NOT score > 0.5 AND is_fraud = 1) AS fn
  FROM s GROUP BY model_version
), prf AS (
  SELECT model_version,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM conf
)
SELECT a.model_version, CAST(a.n AS BIGINT) AS n, CAST(a.positives AS BIGINT) AS positives,
       CASE WHEN a.positives = 0 THEN 0.0 WHEN a.negatives = 0 THEN 1.0 ELSE a.pr END AS auprc,
       CASE WHEN a.positives = 0 THEN 0.0 WHEN a.negatives = 0 THEN 1.0 ELSE a.roc END AS auroc,
       prf.precision, prf.recall,
       CASE WHEN prf.precision + prf.recall = 0 THEN 0.0
            ELSE 2 * prf.precision * prf.recall / (prf.precision + prf.recall) END AS f1,
       a.recall_at_fpr_01
FROM areas a JOIN prf USING (model_version)
"""

CHAMPION_CHALLENGER_COMPARISON_SQL = """
WITH pay AS (
  SELECT transaction_id, arg_min(is_fraud, ingested_at) AS is_fraud
  FROM payments GROUP BY transaction_id
), rs AS (
  SELECT DISTINCT transaction_id, model_version, score FROM risk_scores WHERE score IS NOT NULL
), common AS (
  SELECT transaction_id FROM rs GROUP BY transaction_id
  HAVING count(DISTINCT model_version) = (SELECT count(DISTINCT model_version) FROM risk_scores)
), s AS (
  SELECT rs.transaction_id, rs.model_version, rs.score, pay.is_fraud
  FROM rs JOIN pay USING (transaction_id) JOIN common USING (transaction_id)
)""" + _CURVE_AREAS_SQL + """
SELECT model_version, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives = 0 THEN 0.0 WHEN negatives = 0 THEN 1.0 ELSE pr END AS auprc,
       CASE WHEN positives = 0 THEN 0.0 WHEN negatives = 0 THEN 1.0 ELSE roc END AS auroc,
       recall_at_fpr_01
FROM areas
"""

CLASSIFICATION_REPORT_SQL = SCORED_SQL + """
, c AS (
  SELECT model_version,
         count(*) FILTER (WHERE score > 0.5 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5 AND is_fraud <> 1) AS fp,
         count(*) FILTER (WHERE NOT score > 0.5 AND is_fraud = 1) AS fn,
         count(*) FILTER (WHERE NOT score > 0.5 AND is_fraud <> 1) AS tn
  FROM s GROUP BY model_version
), k AS (
  SELECT model_version, tp + fp + fn + tn AS total, tp + tn AS correct,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         tp + fn AS s1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM k
)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL,
  CASE WHEN total = 0 THEN 0.0 ELSE correct / total END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model_version, 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / total END, CAST(total AS BIGINT) FROM f
"""

MONITOR_MODEL_PERFORMANCE_SQL = """
WITH pay AS (
  SELECT transaction_id, arg_min(is_fraud, ingested_at) AS is_fraud
  FROM payments GROUP BY transaction_id
), rs AS (
  SELECT DISTINCT transaction_id, model_version, scored_at, score, decision FROM risk_scores
), s AS (
  SELECT rs.*, pay.is_fraud,
         CAST(timezone('UTC', rs.scored_at) AS DATE) AS day,
         decision IN ('review', 'decline') AS alert
  FROM rs JOIN pay USING (transaction_id)
), c AS (
  SELECT model_version, day, count(*) AS volume, count(*) FILTER (WHERE alert) AS alerts,
         count(*) FILTER (WHERE is_fraud = 1) AS fraud,
         count(*) FILTER (WHERE alert AND is_fraud = 1) AS tp
  FROM s GROUP BY 1, 2
), m AS (
  SELECT *, alerts / volume AS alert_rate,
         CASE WHEN alerts = 0 THEN 0.0 ELSE tp / alerts END AS precision,
         CASE WHEN fraud = 0 THEN 0.0 ELSE tp / fraud END AS recall
  FROM c
)
SELECT model_version, day, CAST(volume AS BIGINT) AS volume, CAST(alerts AS BIGINT) AS alerts,
       CAST(fraud AS BIGINT) AS fraud, CAST(tp AS BIGINT) AS tp, alert_rate, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

STREAM_MONITOR_ALERTS_SQL = """
WITH rs AS (SELECT DISTINCT transaction_id, model_version, scored_at, decision FROM risk_scores),
w AS (
  SELECT model_version, timezone('UTC', date_trunc('hour', timezone('UTC', scored_at))) AS window_start,
         decision
  FROM rs
)
SELECT model_version, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS volume, count(*) FILTER (WHERE decision IN ('review', 'decline')) AS alerts,
       count(*) FILTER (WHERE decision = 'error') AS errors,
       count(*) FILTER (WHERE decision IN ('review', 'decline')) / count(*) AS alert_rate
FROM w GROUP BY 1, 2
"""

def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, FP, precision, recall and FPR at every distinct score of each model version."""
    curve = metrics.threshold_curve(scored_labelled(spark, tables_dir), MODEL, "is_fraud", "score")
    return curve.select(
        "model_version", "threshold", "tp", "fp", "precision", "recall", "fpr"
    )


def _summary(points: DataFrame) -> DataFrame:
    curve = metrics.curve_from_points(points, MODEL)
    return metrics.curve_summary(curve, MODEL, max_fpr=0.01).withColumnRenamed(
        "recall_at_fpr", "recall_at_fpr_01"
    )


def evaluate_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUPRC, AUROC, precision/recall/F1 at 0.5 and recall at 1% FPR per model.

    The scorer log is read once, into distinct-score points; every metric comes from them.
    """
    points = metrics.score_points(scored_labelled(spark, tables_dir), MODEL, "is_fraud", "score")
    summary = _summary(points)
    prf = metrics.with_precision_recall_f1(metrics.confusion_from_points(points, MODEL, 0.5))
    return summary.join(prf, MODEL, "inner").select(
        "model_version", "n", "positives", "auprc", "auroc", "precision", "recall", "f1",
        "recall_at_fpr_01",
    )


def champion_challenger_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production and candidate models compared on exactly the transactions every
    model version scored."""
    scored = scored_labelled(spark, tables_dir)
    versions = scored.sparkSession.read.schema("model_version string").parquet(
        f"{tables_dir.rstrip('/')}/risk_scores.parquet"
    ).agg(F.count_distinct("model_version").alias("__v"))
    common = (
        scored.groupBy("transaction_id")
        .agg(F.count_distinct("model_version").alias("__k"))
        .crossJoin(F.broadcast(versions))
        .where(F.col("__k") == F.col("__v"))
        .select("transaction_id")
    )
    both = scored.join(common, "transaction_id", "left_semi")
    return _summary(metrics.score_points(both, MODEL, "is_fraud", "score")).select(
        "model_version", "n", "positives", "auprc", "auroc", "recall_at_fpr_01"
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, FP, FN, TN of each model at score > 0.5."""
    return metrics.confusion_counts(
        scored_labelled(spark, tables_dir), MODEL, "is_fraud", F.col("score") > 0.5
    )


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages per model."""
    counts = metrics.confusion_counts(
        scored_labelled(spark, tables_dir), MODEL, "is_fraud", F.col("score") > 0.5
    )
    return metrics.classification_report(counts, MODEL)


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log-likelihood of each model's scores."""
    return metrics.log_loss(scored_labelled(spark, tables_dir), MODEL, "is_fraud", "score")


def monitor_model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, alert rate and alert precision, recall and F1 per model version."""
    scored = scored_labelled(spark, tables_dir, keep_null_scores=True)
    alert = F.col("decision").isin("review", "decline")
    fraud = F.col("is_fraud") == 1
    daily = scored.groupBy("model_version", utc_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(alert).alias("alerts"),
        F.count_if(fraud).alias("fraud"),
        F.count_if(alert & fraud).alias("tp"),
    )
    out = daily.withColumns(
        {
            "alert_rate": F.col("alerts") / F.col("volume"),
            "precision": metrics.safe_ratio(F.col("tp"), F.col("alerts")),
            "recall": metrics.safe_ratio(F.col("tp"), F.col("fraud")),
        }
    )
    return out.withColumn(
        "f1",
        metrics.safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


BASELINE_START, CURRENT_START, CURRENT_END = (
    "2026-05-01T00:00:00Z",
    "2026-05-16T00:00:00Z",
    "2026-05-31T00:00:00Z",
)

MONITOR_FEATURE_DRIFT_SQL = """
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), r AS (
  SELECT *, CASE
      WHEN "timestamp" >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-05-16 00:00:00+00' THEN 'baseline'
      WHEN "timestamp" >= TIMESTAMPTZ '2026-05-16 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-05-31 00:00:00+00' THEN 'current'
    END AS period
  FROM p
), vals AS (
  SELECT transaction_amount AS a, count(*) AS cnt FROM r
  WHERE period = 'baseline' AND transaction_amount IS NOT NULL GROUP BY 1
), cum AS (
  SELECT a, sum(cnt) OVER (ORDER BY a) AS c, sum(cnt) OVER () AS n FROM vals
), edges AS (
  SELECT k, (SELECT min(a) FROM cum WHERE c * 10 >= k * n) AS e FROM range(1, 10) t(k)
), binned AS (
  SELECT r.period, 'transaction_amount' AS feature,
         CASE WHEN r.transaction_amount IS NULL THEN 'null'
              ELSE 'v:' || CAST((SELECT count(*) FROM edges WHERE r.transaction_amount > edges.e) AS VARCHAR) END AS bin
  FROM r WHERE r.period IS NOT NULL
  UNION ALL
  SELECT period, 'location_country',
         CASE WHEN location_country IS NULL THEN 'null' ELSE 'v:' || upper(trim(location_country)) END
  FROM r WHERE period IS NOT NULL
  UNION ALL
  SELECT period, 'device_type',
         CASE WHEN device_type IS NULL THEN 'null' ELSE 'v:' || lower(trim(device_type)) END
  FROM r WHERE period IS NOT NULL
  UNION ALL
  SELECT period, 'tx_hour', 'v:' || CAST(hour(timezone('UTC', "timestamp")) AS VARCHAR)
  FROM r WHERE period IS NOT NULL
), counts AS (
  SELECT period, feature, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY period, feature) AS share FROM counts
), j AS (
  SELECT coalesce(b.feature, c.feature) AS feature,
         greatest(coalesce(b.share, 0), 1e-6) AS bs, greatest(coalesce(c.share, 0), 1e-6) AS cs
  FROM (SELECT * FROM shares WHERE period = 'baseline') b
  FULL OUTER JOIN (SELECT * FROM shares WHERE period = 'current') c
    ON b.feature = c.feature AND b.bin = c.bin
)
SELECT feature, sum((cs - bs) * ln(cs / bs)) AS psi FROM j GROUP BY feature
"""


def monitor_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of amount (baseline deciles), country, device type and
    hour between the first and second half of May 2026."""
    from txrisk.functions.time import utc_hour
    from txrisk.operators import drift
    from txrisk.operators.prefix import smallest_at_share
    from txrisk.plans.common import instant, payments_once

    p = payments_once(spark, tables_dir)
    ts = F.col("timestamp")
    period = (
        F.when((ts >= instant(BASELINE_START)) & (ts < instant(CURRENT_START)), F.lit("baseline"))
        .when((ts >= instant(CURRENT_START)) & (ts < instant(CURRENT_END)), F.lit("current"))
    )
    rows = p.withColumn("period", period).where(F.col("period").isNotNull())
    edges = smallest_at_share(
        rows.where(F.col("period") == "baseline"),
        "transaction_amount",
        {f"e{k}": (k, 10) for k in range(1, 10)},
    )
    with_edges = rows.crossJoin(F.broadcast(edges))
    amount_bin = F.when(
        F.col("transaction_amount").isNotNull(),
        drift.edge_bin(F.col("transaction_amount"), [F.col(f"e{k}") for k in range(1, 10)]),
    )
    binned = drift.fan_out(
        with_edges,
        {
            "transaction_amount": amount_bin,
            "location_country": F.upper(F.trim("location_country")),
            "device_type": F.lower(F.trim("device_type")),
            "tx_hour": utc_hour("timestamp"),
        },
    )
    return drift.population_stability(binned)


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud probability that each score of each risk model stands for.

    Per model it never falls as the score rises and fits the observed labels best. A class-weighted
    model's own scores rank payments well but overstate their risk.
    """
    points = metrics.score_points(scored_labelled(spark, tables_dir), MODEL, "is_fraud", "score").select(
        "model_version", F.col("threshold").alias("score"), (F.col("pos_at") + F.col("neg_at")).alias("n"), F.col("pos_at").alias("n_fraud")
    )
    return isotonic(points, "model_version", "score", "n", "n_fraud").select("model_version", "score", "n", "n_fraud", "probability")

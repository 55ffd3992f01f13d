"""What was known at the time of each payment: account attributes, users of the same network
address, and how far the user had moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.text import strip_ws
from txrisk.operators import history
from txrisk.operators.enrich import enrich
from txrisk.plans.common import payments_once
from txrisk.plans.exploration import PAYMENTS_ONCE_SQL
from txrisk.plans.features import DAY, HOUR
from txrisk.plans.payloads import PARSE_JSON_PAYLOADS_SQL, PARSE_XML_PAYLOADS_SQL, latest_payloads
from txrisk.sources import tables

EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 1000.0
STATE = ["home_country", "segment", "kyc_level", "credit_limit"]

ACCOUNT_STATE_AT_PAYMENT_SQL = PAYMENTS_ONCE_SQL + """
, u AS (SELECT DISTINCT * FROM account_updates)
, d AS (
  SELECT p.transaction_id, max(u.change_id) AS change_id
  FROM p JOIN u ON u.user_id = p.user_id AND u.changed_at <= p."timestamp" GROUP BY 1
), s AS (
  SELECT p.transaction_id, p.user_id, p."timestamp", d.change_id,
         upper(trim(CASE WHEN d.change_id IS NULL THEN a.home_country ELSE u.home_country END)) AS home_country,
         CASE WHEN d.change_id IS NULL THEN a.segment ELSE u.segment END AS segment,
         CASE WHEN d.change_id IS NULL THEN a.kyc_level ELSE u.kyc_level END AS kyc_level,
         CASE WHEN d.change_id IS NULL THEN a.credit_limit ELSE u.credit_limit END AS credit_limit,
         upper(trim(p.location_country)) AS location_country
  FROM p LEFT JOIN d USING (transaction_id) LEFT JOIN u ON u.change_id = d.change_id
  LEFT JOIN accounts a ON a.user_id = p.user_id
)
SELECT transaction_id, user_id, "timestamp", change_id, home_country, segment, kyc_level, credit_limit,
       location_country <> home_country AS is_foreign
FROM s
"""

IP_SHARED_USERS_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id, ip_address, "timestamp",
  CASE WHEN ip_address IS NOT NULL THEN count(DISTINCT user_id) OVER (PARTITION BY ip_address ORDER BY "timestamp"
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS ip_users_1h,
  CASE WHEN ip_address IS NOT NULL THEN count(DISTINCT user_id) OVER (PARTITION BY ip_address ORDER BY "timestamp"
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) END AS ip_users_24h
FROM p
"""

IMPOSSIBLE_TRAVEL_SQL = PAYMENTS_ONCE_SQL + f"""
, v AS (
  SELECT payload_id, transaction_id, lat, lon FROM ({PARSE_JSON_PAYLOADS_SQL}) WHERE parse_ok
  UNION ALL SELECT payload_id, transaction_id, lat, lon FROM ({PARSE_XML_PAYLOADS_SQL}) WHERE parse_ok
), latest AS (
  SELECT v.* FROM v JOIN payloads USING (payload_id)
  QUALIFY row_number() OVER (PARTITION BY v.transaction_id ORDER BY received_at DESC, payload_id DESC) = 1
), l AS (
  SELECT p.transaction_id, user_id, "timestamp", radians(lat) AS lat, radians(lon) AS lon
  FROM p JOIN latest USING (transaction_id) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), b AS (
  SELECT *, lag(transaction_id) OVER w AS previous_id, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 3.6e9 AS hours
  FROM l WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
), d AS (
  SELECT *, CASE WHEN previous_id IS NOT NULL THEN 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin((lat - lat0) / 2) ** 2
            + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) END AS distance_km
  FROM b
)
SELECT transaction_id, user_id, "timestamp", previous_id, distance_km, hours,
       CASE WHEN hours > 0 THEN distance_km / hours END AS speed_kmh, distance_km > {MAX_SPEED_KMH} * hours AS impossible
FROM d
"""


def account_state_at_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with the account attributes in force when it was made.

    The change feed decides from its first change on, deletions (all attributes null) included;
    before that the accounts table does. ``change_id`` names the deciding change.
    """
    p = payments_once(spark, tables_dir).select("transaction_id", "user_id", "timestamp", "location_country")
    changes = tables.account_updates(spark, tables_dir)
    deleted = F.col("op") == "delete"
    changes = changes.select("user_id", "changed_at", "change_id", *[F.when(~deleted, F.col(c)).alias(c) for c in STATE])
    known = history.state_as_of(p, changes, "user_id", "timestamp", "changed_at", "change_id", STATE)
    out = enrich(known, tables.accounts(spark, tables_dir), "user_id", STATE)
    state = {c: F.when(F.col("state").isNull(), F.col(c)).otherwise(F.col(f"state.{c}")) for c in STATE}
    state["home_country"] = F.upper(strip_ws(state["home_country"]))
    return out.withColumns(state).select(
        "transaction_id", "user_id", "timestamp", F.col("state.change_id").alias("change_id"), *STATE,
        (F.upper(strip_ws("location_country")) != F.col("home_country")).alias("is_foreign"),
    )


def ip_shared_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different users paid from the payment's network address in the last hour and 24
    hours, this payment included. Many users behind one address point to a shared attack tool."""
    counts = history.distinct_in_windows(payments_once(spark, tables_dir), "ip_address", "user_id", {"1h": HOUR, "24h": DAY})
    return counts.withColumnsRenamed({"members_1h": "ip_users_1h", "members_24h": "ip_users_24h"})


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on the earth's surface between two positions in degrees (haversine formula)."""
    half = F.sin((F.radians(lat) - F.radians(other_lat)) / 2) ** 2
    half += F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin((F.radians(lon) - F.radians(other_lon)) / 2) ** 2
    # Rounding can take opposite points just over 1.
    return F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half))) * (2 * EARTH_RADIUS_KM)


def travel(located: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Distance, time and speed from the user's previous located payment, and whether it is too
    far away to be reached in time. All are null for a user's first one."""
    was = history.previous_row(located, "user_id", ["lat", "lon"])
    micros = F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")
    return was.withColumns({
        "previous_id": F.col("previous.transaction_id"),
        "distance_km": great_circle_km(F.col("lat"), F.col("lon"), F.col("previous.lat"), F.col("previous.lon")),
        "hours": micros / F.lit(3.6e9),
    }).select(
        "transaction_id", "user_id", "timestamp", "previous_id", "distance_km", "hours",
        F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours")).alias("speed_kmh"),
        (F.col("distance_km") > F.lit(max_speed_kmh) * F.col("hours")).alias("impossible"),
    )


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with a position in their session payload, and whether the user can have come there
    from the previous one."""
    positions = latest_payloads(spark, tables_dir, ["lat", "lon"]).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    p = payments_once(spark, tables_dir).select("transaction_id", "user_id", "timestamp")
    return travel(p.join(positions, "transaction_id"))

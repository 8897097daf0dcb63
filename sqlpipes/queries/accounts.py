"""Jobs over the accounts snapshot and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlpipes.operators.joins import asof_join
from sqlpipes.operators.ordered import ranks_within, running_max
from sqlpipes.operators.sizing import small_side
from sqlpipes.session import prepare
from sqlpipes.sources import changelog, topic
from sqlpipes.sources.tables import read_table

ACCOUNT_COLUMNS = ["account_id", "display_name", "tier", "home_station", "email", "balance_cents"]
TIERS = ["basic", "plus", "pro", "student", "internal"]


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "accounts")


def tier_norm(col="tier"):
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def win_rank_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by balance within their normalised tier.

    A handful of tiers hold every account, so a window per tier would sort a
    whole tier in one task; the ranking runs over range partitions instead.
    """
    a = _accounts(spark, data_dir).select("account_id", tier_norm().alias("tier_norm"), "balance_cents")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranks_within(a, "tier_norm", "balance_cents", "account_id", parts)


def sort_limit_offset(spark: SparkSession, data_dir: str, skip: int = 10, take: int = 20) -> DataFrame:
    """Positions ``skip + 1`` to ``skip + take`` of accounts by balance.

    Balance descending with NULLs last, then account_id; planned as a
    top-k per partition plus a merge, never a full sort on one task.
    """
    order = [F.col("balance_cents").desc_nulls_last(), F.col("account_id").asc()]
    page = _accounts(spark, data_dir).select("account_id", "balance_cents").orderBy(*order).offset(skip).limit(take)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + skip).cast("int").alias("position"), "account_id", "balance_cents")


def filter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying-tier accounts with a modest balance and an org address or none."""
    a = _accounts(spark, data_dir)
    cond = (
        F.lower(F.trim("tier")).isin("plus", "pro")
        & F.col("balance_cents").between(0, 100000)
        & (F.col("email").isNull() | F.lower("email").endswith("@example.org"))
    )
    return a.where(cond).select("account_id", "tier", "balance_cents", "email")


def subquery_above_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance exceeds the mean of their home station's accounts.

    Written as a correlated scalar subquery; Catalyst rewrites it into an
    aggregate joined on the station.
    """
    a = _accounts(spark, data_dir)
    return spark.sql(
        """
        SELECT account_id, home_station, balance_cents, station_mean FROM (
          SELECT a.account_id, a.home_station, a.balance_cents,
                 (SELECT avg(b.balance_cents) FROM {accounts} b
                   WHERE b.home_station = a.home_station) AS station_mean
          FROM {accounts} a
          WHERE a.home_station IS NOT NULL)
        WHERE balance_cents > station_mean
        """,
        accounts=a,
    )


def join_equi_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of accounts to their home stations."""
    a = _accounts(spark, data_dir).select("account_id", "home_station")
    s = read_table(spark, data_dir, "stations").select("station_id", "station_name")
    j = a.join(s, a["home_station"] == s["station_id"], "full")
    return j.select("account_id", "station_id", "station_name")


def fn_string_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy, upper-cased, initials, length and padded id of account names."""
    a = _accounts(spark, data_dir)
    trimmed = F.regexp_replace(F.trim("display_name"), " +", " ")
    words = F.split(F.col("name_trim"), " ")
    ident = F.col("account_id").cast("string")
    return (
        a.withColumn("name_trim", trimmed)
        .select(
            "account_id",
            "name_trim",
            F.upper("name_trim").alias("name_upper"),
            F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), "").alias("initials"),
            F.char_length("name_trim").alias("name_len"),
            F.when(F.length(ident) >= 12, ident).otherwise(F.lpad(ident, 12, "0")).alias("padded_id"),
        )
    )


def fn_hash_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymised emails: normalised address, its SHA-256 and its domain."""
    a = _accounts(spark, data_dir)
    norm = F.lower(F.trim("email"))
    return a.select(
        "account_id",
        norm.alias("email_norm"),
        F.sha2(norm, 256).alias("email_sha256"),
        F.substring_index(norm, "@", -1).alias("domain"),
    )


def fn_conditional_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tier, balance state and defaults for missing values."""
    a = _accounts(spark, data_dir)
    t = F.lower(F.trim("tier"))
    b = F.col("balance_cents")
    return a.select(
        "account_id",
        F.when(F.col("tier").isNull(), "unknown").when(t.isin(*TIERS), t).otherwise("other").alias("tier_norm"),
        F.when(b < 0, "negative").when(b == 0, "zero").otherwise("positive").alias("balance_state"),
        F.coalesce("home_station", F.lit(0)).alias("home_or_zero"),
        F.nullif(F.trim("email"), F.lit("")).alias("email_or_null"),
    )


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts snapshot with the whole change feed applied (batch)."""
    snap = _accounts(spark, data_dir)
    changes = read_table(spark, data_dir, "account_changes")
    return changelog.apply_changes(snap, changes, "account_id", "change_seq", ACCOUNT_COLUMNS)


# The day the accounts snapshot was taken; every change in the feed is later in sequence.
SNAPSHOT_AT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def account_history(spark: SparkSession, data_dir: str, snapshot_at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Every version of every account with the interval in which it held.

    A version ends at the earliest commit time among the account's later changes, so a change that committed out of
    order also ends the versions it overtook; versions that never held are left out. Later changes come first in the
    scan, in segments of sequence numbers, so an account with very many changes is not one task.
    """
    fields = ACCOUNT_COLUMNS[1:]
    snap = _accounts(spark, data_dir).select(
        "account_id", F.lit(snapshot_at).alias("valid_from"), F.lit(None).cast("bigint").alias("change_seq"),
        F.lit("r").alias("op"), *fields,
    )
    ch = changelog.keyed_changes(read_table(spark, data_dir, "account_changes"), "account_id", "change_seq")
    ch = ch.select(
        F.col("_key").alias("account_id"), F.col("source_ts").alias("valid_from"), "change_seq", "op",
        *[F.col(f"after.{c}").alias(c) for c in fields],
    )
    rows = ch.unionByName(snap).select(
        "*", F.coalesce(-F.col("change_seq"), F.lit(2**63 - 1)).alias("_back"),
        (-F.unix_micros("valid_from")).alias("_early"),
    )
    scan = running_max(
        rows, "account_id", ["_back"], "_early", F.floor(F.col("_back") / 1_000_000), "_next", include_row=False
    )
    held = scan.withColumn("valid_to", F.timestamp_micros(-F.col("_next"))).where(
        F.col("op").isin(*changelog.UPSERT_OPS) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )
    return held.select("account_id", "valid_from", "valid_to", "change_seq", *fields)


def pays_with_tier_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its account's tier as it stood at payment time.

    The version at a pay is the account's change with the greatest
    change_seq among those with source_ts <= event_time. A running maximum
    over each account's changes in source_ts order turns this into a step
    function of time, joined to the pays as of their event time.
    """
    prepare(spark)
    pays = topic.events(spark, data_dir).where(F.col("kind") == "pay").select("event_id", "account_id", "event_time")
    ch = changelog.keyed_changes(read_table(spark, data_dir, "account_changes"), "account_id", "change_seq")
    ch = ch.select(
        F.col("_key").alias("account_id"),
        "source_ts",
        F.struct(F.col("change_seq"), F.col("op"), F.col("after.tier").alias("tier")).alias("c"),
    )
    # Best change among all with source_ts up to each distinct source_ts.
    per_ts = ch.groupBy("account_id", "source_ts").agg(F.max("c").alias("c"))
    # Running best per account, in daily segments so a busy account is not one task.
    steps = running_max(per_ts, "account_id", ["source_ts"], "c", F.date_trunc("day", "source_ts"), "best")
    steps = steps.select("account_id", "source_ts", "best")
    j = asof_join(pays, steps, "account_id", "event_time", "source_ts")
    snap = small_side(_accounts(spark, data_dir).select(F.col("account_id").alias("_aid"), F.col("tier").alias("_snap_tier")))
    j = j.join(snap, j["account_id"] == snap["_aid"], "left")
    has = F.col("best").isNotNull()
    deleted = has & (F.col("best.op") == "d")
    tier = F.when(has, F.when(deleted, F.lit(None)).otherwise(F.col("best.tier"))).otherwise(F.col("_snap_tier"))
    return j.select("event_id", "account_id", tier.alias("tier"), F.coalesce(deleted, F.lit(False)).alias("deleted"))


# Reference SQL (DuckDB) for the tests.

WIN_RANK_BALANCES_SQL = """
SELECT account_id, coalesce(lower(trim(tier)), 'unknown') AS tier_norm, balance_cents,
       CAST(row_number() OVER (PARTITION BY coalesce(lower(trim(tier)), 'unknown') ORDER BY balance_cents DESC, account_id) AS INTEGER) AS row_number,
       CAST(rank() OVER (PARTITION BY coalesce(lower(trim(tier)), 'unknown') ORDER BY balance_cents DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY coalesce(lower(trim(tier)), 'unknown') ORDER BY balance_cents DESC) AS INTEGER) AS dense_rank
FROM accounts
"""

SORT_LIMIT_OFFSET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY balance_cents DESC NULLS LAST, account_id) + 10 AS INTEGER) AS position,
       account_id, balance_cents
FROM (SELECT * FROM accounts ORDER BY balance_cents DESC NULLS LAST, account_id LIMIT 20 OFFSET 10)
"""

FILTER_ACCOUNTS_SQL = """
SELECT account_id, tier, balance_cents, email FROM accounts
WHERE lower(trim(tier)) IN ('plus', 'pro') AND balance_cents BETWEEN 0 AND 100000
  AND (email IS NULL OR lower(email) LIKE '%@example.org')
"""

SUBQUERY_ABOVE_STATION_MEAN_SQL = """
SELECT * FROM (
  SELECT account_id, home_station, balance_cents,
         (SELECT avg(b.balance_cents) FROM accounts b WHERE b.home_station = a.home_station) AS station_mean
  FROM accounts a WHERE home_station IS NOT NULL)
WHERE balance_cents > station_mean
"""

JOIN_EQUI_FULL_SQL = """
SELECT a.account_id, s.station_id, s.station_name
FROM accounts a FULL OUTER JOIN stations s ON a.home_station = s.station_id
"""

FN_HASH_EMAILS_SQL = """
SELECT account_id, lower(trim(email)) AS email_norm, sha256(lower(trim(email))) AS email_sha256,
       split_part(lower(trim(email)), '@', -1) AS domain
FROM accounts
"""

FN_CONDITIONAL_TIERS_SQL = """
SELECT account_id,
       CASE WHEN tier IS NULL THEN 'unknown'
            WHEN lower(trim(tier)) IN ('basic', 'plus', 'pro', 'student', 'internal') THEN lower(trim(tier))
            ELSE 'other' END AS tier_norm,
       CASE WHEN balance_cents < 0 THEN 'negative' WHEN balance_cents = 0 THEN 'zero' ELSE 'positive' END AS balance_state,
       coalesce(home_station, 0) AS home_or_zero, nullif(trim(email), '') AS email_or_null
FROM accounts
"""

CURRENT_ACCOUNTS_SQL = """
WITH ch AS (
  SELECT DISTINCT ON (change_seq) * FROM account_changes ORDER BY change_seq
), k AS (
  SELECT CASE WHEN op = 'd' THEN before.account_id ELSE after.account_id END AS k, * FROM ch
), last AS (
  SELECT * FROM k WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY change_seq DESC) = 1
)
SELECT coalesce(l.k, s.account_id) AS account_id,
       CASE WHEN l.k IS NULL THEN s.display_name ELSE l.after.display_name END AS display_name,
       CASE WHEN l.k IS NULL THEN s.tier ELSE l.after.tier END AS tier,
       CASE WHEN l.k IS NULL THEN s.home_station ELSE l.after.home_station END AS home_station,
       CASE WHEN l.k IS NULL THEN s.email ELSE l.after.email END AS email,
       CASE WHEN l.k IS NULL THEN s.balance_cents ELSE l.after.balance_cents END AS balance_cents,
       l.change_seq AS last_change_seq
FROM accounts s FULL OUTER JOIN last l ON s.account_id = l.k
WHERE l.k IS NULL OR l.op IN ('c', 'u', 'r')
"""

ACCOUNT_HISTORY_SQL = """
WITH ch AS (
  SELECT DISTINCT ON (change_seq) * FROM account_changes ORDER BY change_seq
), v AS (
  SELECT CASE WHEN op = 'd' THEN before.account_id ELSE after.account_id END AS account_id, source_ts AS valid_from,
         change_seq, op, after.display_name AS display_name, after.tier AS tier, after.home_station AS home_station,
         after.email AS email, after.balance_cents AS balance_cents
  FROM ch
  UNION ALL
  SELECT account_id, TIMESTAMPTZ '2025-06-01 00:00:00+00', NULL, 'r', display_name, tier, home_station, email,
         balance_cents
  FROM accounts
), spans AS (
  SELECT *, min(valid_from) OVER (PARTITION BY account_id ORDER BY change_seq NULLS FIRST
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM v WHERE account_id IS NOT NULL
)
SELECT * EXCLUDE (op) FROM spans WHERE op IN ('c', 'u', 'r') AND (valid_to IS NULL OR valid_to > valid_from)
"""

PAYS_WITH_TIER_AT_TIME_SQL = """
WITH _raw AS (
  SELECT kafka_partition, msg_offset, msg_ts, try(json(try(decode(msg_value)))) AS j
  FROM topic_messages WHERE topic = 'rides.events.v1' AND msg_value IS NOT NULL
), ev AS (
  SELECT CAST(j->>'$.event_id' AS BIGINT) AS event_id, CAST(j->>'$.account_id' AS BIGINT) AS account_id,
         lower(trim(j->>'$.kind')) AS kind, TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ) AS event_time,
         msg_ts, kafka_partition, msg_offset
  FROM _raw
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.account_id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.kind') = 'VARCHAR'
    AND json_type(j, '$.event_time') = 'VARCHAR'
), pays AS (
  SELECT * FROM ev WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_ts, kafka_partition, msg_offset) = 1
), ch AS (
  SELECT DISTINCT ON (change_seq) change_seq, op, source_ts, after.tier AS tier,
         CASE WHEN op = 'd' THEN before.account_id ELSE after.account_id END AS k
  FROM account_changes ORDER BY change_seq
), pick AS (
  SELECT p.event_id, arg_max((c.op, c.tier), c.change_seq) AS v
  FROM pays p JOIN ch c ON c.k = p.account_id AND c.source_ts <= p.event_time
  WHERE p.kind = 'pay' GROUP BY p.event_id
)
SELECT p.event_id, p.account_id,
       CASE WHEN k.v IS NULL THEN a.tier WHEN k.v[1] = 'd' THEN NULL ELSE k.v[2] END AS tier,
       coalesce(k.v[1] = 'd', false) AS deleted
FROM pays p LEFT JOIN pick k USING (event_id) LEFT JOIN accounts a ON a.account_id = p.account_id
WHERE p.kind = 'pay'
"""

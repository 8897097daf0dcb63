"""Batch reports over the deduplicated ride events of the JSON topic.

Every job here reads ``topic_messages``, decodes the JSON topic into one row
per event (the earliest delivery of each ``event_id``) and aggregates,
ranks or joins it. Jobs take ``(spark, data_dir)`` and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlpipes.functions import udfs
from sqlpipes.functions.days import day_slice
from sqlpipes.operators.joins import asof_join, interval_count
from sqlpipes.operators.ordered import number_sessions, with_neighbours
from sqlpipes.operators.sizing import small_side
from sqlpipes.operators.topn import top_n
from sqlpipes.session import prepare
from sqlpipes.sources import topic
from sqlpipes.sources.tables import read_table

EVENT_ORDER = ["event_time", "event_id"]


def segment():
    """Ordered scans per account run in hourly segments (see operators.ordered)."""
    return F.date_trunc("hour", F.col("event_time"))


SESSION_GAP_S = 30 * 60


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return topic.events(spark, data_dir)


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def agg_kind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and kind: event count and statistics of amounts."""
    ev = _events(spark, data_dir)
    a = F.col("amount_cents")
    return ev.groupBy(F.to_date("event_time").alias("event_date"), "kind").agg(
        F.count("*").alias("events"),
        F.count(a).alias("with_amount"),
        F.sum(a).alias("amount_sum"),
        F.min(a).alias("amount_min"),
        F.max(a).alias("amount_max"),
        F.avg(a).alias("amount_avg"),
        F.stddev_samp(a).alias("amount_stddev"),
    )


def agg_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct accounts, stations and devices seen."""
    ev = _events(spark, data_dir)
    return ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("device").alias("devices"),
    )


def agg_rollup_zone_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by station zone and kind, with zone subtotals and a total.

    ``level`` is 0 for (zone, kind), 1 for zone subtotals and 2 for the
    grand total; a NULL zone from the data stays its own group.
    """
    ev = _events(spark, data_dir)
    stations = small_side(read_table(spark, data_dir, "stations").select("station_id", "zone"))
    j = ev.select("station_id", "kind").join(stations, "station_id")
    r = j.rollup("zone", "kind").agg(F.count("*").alias("events"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return r.select(level.alias("level"), "zone", "kind", "events")


def agg_collect_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: first and last kind by time, distinct kinds, count per kind.

    Counts are first reduced per (account, kind), so the hot account
    contributes a handful of rows to the final per-account step.
    """
    ev = _events(spark, data_dir)
    ordk = F.struct(*EVENT_ORDER)
    per_kind = ev.groupBy("account_id", "kind").agg(
        F.count("*").alias("n"), F.min(ordk).alias("first_at"), F.max(ordk).alias("last_at")
    )
    return per_kind.groupBy("account_id").agg(
        F.min_by("kind", "first_at").alias("first_kind"),
        F.max_by("kind", "last_at").alias("last_kind"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("kind_counts"),
    )


def approx_distinct_accounts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per epoch-aligned hour (HyperLogLog sketch).

    With 2^14 registers the standard error is below 1%, well inside 5% of the
    exact count. Quiet hours are kept as a list of hashes and come out exact,
    where registers alone could merge two of a dozen accounts.
    """
    ev = _events(spark, data_dir)
    return ev.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).cast("double").alias("accounts_est")
    ).select(F.col("w.start").alias("window_start"), "accounts_est")


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of payment amounts."""
    ev = _events(spark, data_dir)
    pays = ev.where((F.col("kind") == "pay") & F.col("amount_cents").isNotNull())
    q = F.percentile_approx("amount_cents", [0.5, 0.95], 10000)
    return pays.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("n"), q.alias("_q")
    ).select("event_date", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95"))


def daily_slice_report(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "2025-06-15",
    offset: int = -1,
    pattern: str = "yyyy-MM-dd",
) -> DataFrame:
    """Event counts per kind on day ``run_date + offset``, labelled by ``pattern``."""
    ev = _events(spark, data_dir)
    sl = day_slice(ev, "event_time", run_date, offset, pattern)
    return sl.groupBy("kind", "day_label").agg(F.count("*").alias("events")).select(
        "kind", "events", "day_label"
    )


def sessionize(ev: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Number each account's sessions: a gap strictly over ``gap_s`` starts one.

    Adds ``session_no`` (1-based per account). Both the gap test and the
    running count are segmented scans, safe for a hot account.
    """
    return number_sessions(ev, "account_id", EVENT_ORDER, "event_time", gap_s * 1_000_000, segment())


def _session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account session: its date and the booking steps it holds."""
    ev = _events(spark, data_dir).select("event_id", "account_id", "kind", "event_time")
    s = sessionize(ev)
    ordk = F.struct(*EVENT_ORDER)
    steps = s.groupBy("account_id", "session_no").agg(
        F.min("event_time").alias("start"),
        F.max(F.col("kind") == "search").alias("searched"),
        F.max(F.col("kind") == "book").alias("booked"),
        F.max(F.col("kind") == "pay").alias("paid"),
        F.min(F.when(F.col("kind") == "search", ordk)).alias("first_search"),
        F.max(F.when(F.col("kind") == "pay", ordk)).alias("last_pay"),
    )
    return steps.withColumn("session_date", F.to_date("start"))


def _funnel_counts(sessions: DataFrame, keys: list[str], search_to_pay: Column) -> DataFrame:
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("sessions"),
        _count_true(F.col("searched")).alias("searched"),
        _count_true(F.col("booked")).alias("booked"),
        _count_true(F.col("paid")).alias("paid"),
        _count_true(search_to_pay).alias("search_to_pay"),
    )


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily booking funnel over account sessions (gap over 30 minutes)."""
    paid_later = F.col("last_pay") > F.col("first_search")
    return _funnel_counts(_session_funnel(spark, data_dir), ["session_date"], paid_later)


def session_funnel_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily booking funnel of every account; a pay counts after a search only at a later time, not by event id."""
    paid_later = F.col("last_pay.event_time") > F.col("first_search.event_time")
    return _funnel_counts(_session_funnel(spark, data_dir), ["account_id", "session_date"], paid_later)


def _count_true(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def win_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: previous and next kind of the account, gap and first kind."""
    ev = _events(spark, data_dir).select("event_id", "account_id", "kind", "event_time")
    nb = with_neighbours(ev, "account_id", EVENT_ORDER, ["kind", "event_time"], segment(), first=True)
    return nb.select(
        "event_id",
        "account_id",
        "prev_kind",
        "next_kind",
        (_micros_between(F.col("event_time"), F.col("prev_event_time")) / 1e6).alias("gap_s"),
        "first_kind",
    )


def _taps_in(ev: DataFrame) -> DataFrame:
    return ev.where((F.col("kind") == "tap_in") & F.col("station_id").isNotNull())


def win_station_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tap-ins per station with a 7-day range total and a running total.

    The windows run over the daily counts (one row per station and day),
    not over events.
    """
    ev = _taps_in(_events(spark, data_dir))
    daily = ev.groupBy("station_id", F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("taps")
    )
    daily = daily.withColumn("_day", F.unix_date("event_date"))
    w = Window.partitionBy("station_id").orderBy("_day")
    return daily.select(
        "station_id",
        "event_date",
        "taps",
        F.sum("taps").over(w.rangeBetween(-6, 0)).alias("taps_7d"),
        F.sum("taps").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("taps_cum"),
    )


def tap_counts(ev: DataFrame) -> DataFrame:
    return _taps_in(ev).groupBy("station_id").agg(F.count("*").alias("taps"))


def top_n_stations_per_zone(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` stations with most tap-ins in each zone."""
    counts = tap_counts(_events(spark, data_dir))
    stations = small_side(
        read_table(spark, data_dir, "stations").where(F.col("zone").isNotNull()).select("station_id", "zone")
    )
    j = counts.join(stations, "station_id")
    ranked = top_n(j, ["zone"], [F.col("taps").desc(), F.col("station_id")], n)
    return ranked.select("zone", F.col("rank").cast("int"), "station_id", "taps")


def join_semi_anti_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot account, flagged by whether any event names it."""
    # Distinct before the joins, so that an account with very many events is one row of them.
    ev_accounts = _events(spark, data_dir).select("account_id").distinct()
    accounts = read_table(spark, data_dir, "accounts").select("account_id")
    with_ev = accounts.join(ev_accounts, "account_id", "left_semi").withColumn("has_events", F.lit(True))
    without = accounts.join(ev_accounts, "account_id", "left_anti").withColumn("has_events", F.lit(False))
    return with_ev.unionByName(without)


def join_lookup_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap events enriched with their station's name and zone (left join)."""
    ev = _events(spark, data_dir)
    taps = ev.where(F.col("kind").isin("tap_in", "tap_out") & F.col("station_id").isNotNull())
    stations = small_side(read_table(spark, data_dir, "stations").select("station_id", "station_name", "zone"))
    return taps.select("event_id", "station_id").join(stations, "station_id", "left").select(
        "event_id", "station_id", "station_name", "zone"
    )


def join_interval_search_before_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booking, the searches of its account in the hour up to it."""
    ev = _events(spark, data_dir).select("event_id", "account_id", "kind", "event_time")
    books = ev.where(F.col("kind") == "book").select("event_id", "account_id", "event_time")
    searches = ev.where(F.col("kind") == "search").select("account_id", "event_time")
    return interval_count(books, searches, "account_id", "event_id", "event_time", "event_time", -3600, 0, "searches")


def join_asof_tap_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tap-in with its station's fare version valid at the tap's time."""
    taps = _taps_in(_events(spark, data_dir)).select("event_id", "station_id", "event_time")
    versions = (
        read_table(spark, data_dir, "fare_versions")
        .select("station_id", "valid_from", "fare_cents", "product")
        .dropDuplicates(["station_id", "valid_from"])
    )
    j = asof_join(taps, versions, "station_id", "event_time", "valid_from")
    return j.select("event_id", "station_id", "valid_from", "fare_cents", "product")


def set_union_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station ids named by account home stations or events."""
    ev = _events(spark, data_dir).select(F.col("station_id"))
    homes = read_table(spark, data_dir, "accounts").select(F.col("home_station").alias("station_id"))
    return homes.where(F.col("station_id").isNotNull()).union(ev.where(F.col("station_id").isNotNull())).distinct()


def set_intersect_payers_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that paid and also appear in the account change feed."""
    payers = _events(spark, data_dir).where(F.col("kind") == "pay").select("account_id")
    ch = read_table(spark, data_dir, "account_changes")
    changed = ch.select(F.col("after.account_id").alias("account_id")).union(
        ch.select(F.col("before.account_id").alias("account_id"))
    ).where(F.col("account_id").isNotNull())
    return payers.intersect(changed)


def set_except_untapped_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that no tap_in or tap_out event names."""
    ev = _events(spark, data_dir)
    tapped = ev.where(F.col("kind").isin("tap_in", "tap_out")).select("station_id")
    stations = read_table(spark, data_dir, "stations").select("station_id")
    return stations.subtract(tapped)


def fn_datetime_parts(spark: SparkSession, data_dir: str, local_zone: str = "Europe/Berlin") -> DataFrame:
    """Date and time parts of each event in UTC, plus local station time."""
    ev = _events(spark, data_dir)
    t = F.col("event_time")
    d = F.to_date(t)
    return ev.select(
        "event_id",
        d.alias("event_date"),
        F.hour(t).alias("hour"),
        (F.weekday(d) + 1).alias("iso_dow"),
        F.date_sub(d, F.weekday(d)).alias("week_start"),
        F.convert_timezone(F.lit("UTC"), F.lit(local_zone), t.cast("timestamp_ntz")).alias("local_ts"),
        F.unix_millis(t).alias("epoch_ms"),
    )


PROPS_SCHEMA = "app_ver string, note string, trace string"


def fn_json_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested fields of each event's JSON props object."""
    ev = _events(spark, data_dir)
    p = F.from_json("props", PROPS_SCHEMA)
    return ev.select(
        "event_id",
        p["app_ver"].alias("app_ver"),
        p["note"].alias("note"),
        F.char_length(p["trace"]).alias("trace_len"),
    )


def udf_scalar_fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band each payment with the registered SQL function ``fare_band``."""
    ev = _events(spark, data_dir)
    udfs.register_fare_band(spark)
    pays = ev.where(F.col("kind") == "pay").select("event_id", "amount_cents")
    return pays.select("event_id", F.expr("fare_band(amount_cents)").alias("band"))


def udf_aggregate_geomean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily geometric mean of positive payment amounts, by a user-defined aggregate."""
    ev = _events(spark, data_dir)
    pays = ev.where((F.col("kind") == "pay") & (F.col("amount_cents") > 0)).withColumn(
        "event_date", F.to_date("event_time")
    )
    return udfs.geomean(pays, ["event_date"], "amount_cents")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records of both topics arrive, per topic, arrival day and band."""
    prepare(spark)
    msgs = topic.messages(spark, data_dir).dropDuplicates(["topic", "kafka_partition", "msg_offset"])
    js = topic.parse_json_payload(msgs.where(F.col("topic") == topic.JSON_TOPIC))
    js = js.select("topic", "msg_ts", "event_time")
    cs = msgs.where(F.col("topic") == topic.CSV_TOPIC).select(
        "topic", "msg_ts", topic.csv_sixth_field_time().alias("event_time")
    )
    both = js.unionByName(cs).where(F.col("event_time").isNotNull())
    delay = _micros_between(F.col("msg_ts"), F.col("event_time")) / 1e6
    band = (
        F.when(F.col("delay") < 60, "on_time")
        .when(F.col("delay") < 3600, "minutes")
        .when(F.col("delay") < 86400, "hours")
        .otherwise("days")
    )
    return (
        both.withColumn("delay", delay)
        .groupBy("topic", F.to_date("msg_ts").alias("arrival_date"), band.alias("band"))
        .agg(F.count("*").alias("messages"), F.max("delay").alias("max_delay_s"))
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered records, producer retries and tombstones per topic partition."""
    prepare(spark)
    msgs = topic.messages(spark, data_dir).select("topic", "kafka_partition", "msg_offset", "msg_value")
    tp = ["topic", "kafka_partition"]
    records = msgs.groupBy(*tp).agg(F.count("*").alias("records"))
    distinct = msgs.dropDuplicates(["topic", "kafka_partition", "msg_offset"])
    per_value = (
        distinct.where(F.col("msg_value").isNotNull())
        .groupBy(*tp, "msg_value")
        .agg((F.count("*") - 1).alias("_extra"))
    )
    retried = per_value.groupBy(*tp).agg(F.sum("_extra").alias("retried"))
    per_tp = distinct.groupBy(*tp).agg(
        F.count("*").alias("_distinct"),
        F.count(F.when(F.col("msg_value").isNull(), 1)).alias("tombstones"),
    )
    out = records.join(per_tp, tp).join(retried, tp, "left")
    return out.select(
        *tp,
        "records",
        (F.col("records") - F.col("_distinct")).alias("redelivered"),
        F.coalesce("retried", F.lit(0)).cast("bigint").alias("retried"),
        "tombstones",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests to check the
# jobs above. EVENTS_SQL decodes and deduplicates the JSON topic the same
# way as ``sources.topic.events``.
# ---------------------------------------------------------------------------

EVENTS_SQL = """
WITH _raw AS (
  SELECT kafka_partition, msg_offset, msg_ts, try(json(try(decode(msg_value)))) AS j
  FROM topic_messages
  WHERE topic = 'rides.events.v1' AND msg_value IS NOT NULL
), _typed AS (
  SELECT kafka_partition, msg_offset, msg_ts,
         CAST(j->>'$.event_id' AS BIGINT) AS event_id,
         CAST(j->>'$.account_id' AS BIGINT) AS account_id,
         lower(trim(j->>'$.kind')) AS kind,
         CASE WHEN json_type(j, '$.station_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.station_id' AS INTEGER) END AS station_id,
         CASE WHEN json_type(j, '$.amount_cents') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.amount_cents' AS BIGINT) END AS amount_cents,
         TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ) AS event_time,
         j->>'$.device' AS device,
         j->'$.props' AS props
  FROM _raw
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.account_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.kind') = 'VARCHAR'
    AND json_type(j, '$.event_time') = 'VARCHAR'
), events AS (
  SELECT * FROM _typed
  WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_ts, kafka_partition, msg_offset) = 1
)
"""

AGG_KIND_DAILY_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, kind, count(*) AS events,
       count(amount_cents) AS with_amount, CAST(sum(amount_cents) AS BIGINT) AS amount_sum,
       min(amount_cents) AS amount_min, max(amount_cents) AS amount_max,
       avg(amount_cents) AS amount_avg, stddev_samp(amount_cents) AS amount_stddev
FROM events GROUP BY 1, 2
"""

AGG_DISTINCT_DAILY_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT account_id) AS accounts,
       count(DISTINCT station_id) AS stations, count(DISTINCT device) AS devices
FROM events GROUP BY 1
"""

AGG_ROLLUP_ZONE_KIND_SQL = EVENTS_SQL + """
SELECT CAST(CASE grouping(s.zone, e.kind) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       s.zone AS zone, e.kind AS kind, count(*) AS events
FROM events e JOIN stations s ON e.station_id = s.station_id
GROUP BY GROUPING SETS ((s.zone, e.kind), (s.zone), ())
"""

AGG_COLLECT_KINDS_SQL = EVENTS_SQL + """
, per_kind AS (SELECT account_id, kind, count(*) AS n FROM events GROUP BY 1, 2)
SELECT e.account_id,
       arg_min(kind, (event_time, event_id)) AS first_kind,
       arg_max(kind, (event_time, event_id)) AS last_kind,
       list_sort(list_distinct(list(kind))) AS kinds,
       (SELECT map_from_entries(list((p.kind, p.n))) FROM per_kind p WHERE p.account_id = e.account_id) AS kind_counts
FROM events e GROUP BY e.account_id
"""

WIN_EVENT_GAPS_SQL = EVENTS_SQL + """
SELECT event_id, account_id,
       lag(kind) OVER w AS prev_kind, lead(kind) OVER w AS next_kind,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_s,
       first_value(kind) OVER w AS first_kind
FROM events
WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)
"""

SESSIONS_SQL = EVENTS_SQL + """
, g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_s
  FROM events WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS sno FROM g
), per AS (
  SELECT account_id, sno, min(event_time) AS st,
         bool_or(kind = 'search') AS searched, bool_or(kind = 'book') AS booked, bool_or(kind = 'pay') AS paid,
         min(CASE WHEN kind = 'search' THEN (event_time, event_id) END) AS fs,
         max(CASE WHEN kind = 'pay' THEN (event_time, event_id) END) AS lp
  FROM s GROUP BY 1, 2
)
"""

SESSION_FUNNEL_DAILY_SQL = SESSIONS_SQL + """
SELECT CAST(st AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE searched) AS searched, count(*) FILTER (WHERE booked) AS booked,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE lp > fs) AS search_to_pay
FROM per GROUP BY 1
"""

SESSION_FUNNEL_PER_ACCOUNT_SQL = SESSIONS_SQL + """
SELECT account_id, CAST(st AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE searched) AS searched, count(*) FILTER (WHERE booked) AS booked,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE lp[1] > fs[1]) AS search_to_pay
FROM per GROUP BY 1, 2
"""

WIN_STATION_ROLLING_SQL = EVENTS_SQL + """
, d AS (
  SELECT station_id, CAST(event_time AS DATE) AS event_date, count(*) AS taps
  FROM events WHERE kind = 'tap_in' AND station_id IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, event_date, taps,
       CAST(sum(taps) OVER (PARTITION BY station_id ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS taps_7d,
       CAST(sum(taps) OVER (PARTITION BY station_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS taps_cum
FROM d
"""

TOP_N_STATIONS_PER_ZONE_SQL = EVENTS_SQL + """
, c AS (SELECT station_id, count(*) AS taps FROM events WHERE kind = 'tap_in' AND station_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT s.zone, CAST(row_number() OVER (PARTITION BY s.zone ORDER BY c.taps DESC, c.station_id) AS INTEGER) AS rank,
         c.station_id, c.taps
  FROM c JOIN stations s ON s.station_id = c.station_id WHERE s.zone IS NOT NULL
) WHERE rank <= 3
"""

JOIN_SEMI_ANTI_ACCOUNTS_SQL = EVENTS_SQL + """
SELECT a.account_id, EXISTS (SELECT 1 FROM events e WHERE e.account_id = a.account_id) AS has_events
FROM accounts a
"""

JOIN_LOOKUP_TAPS_SQL = EVENTS_SQL + """
SELECT e.event_id, e.station_id, s.station_name, s.zone
FROM events e LEFT JOIN stations s ON s.station_id = e.station_id
WHERE e.kind IN ('tap_in', 'tap_out') AND e.station_id IS NOT NULL
"""

JOIN_INTERVAL_SEARCH_BEFORE_BOOK_SQL = EVENTS_SQL + """
SELECT b.event_id, b.account_id, count(s.event_id) AS searches
FROM events b LEFT JOIN events s
  ON s.account_id = b.account_id AND s.kind = 'search'
 AND s.event_time BETWEEN b.event_time - INTERVAL 1 HOUR AND b.event_time
WHERE b.kind = 'book'
GROUP BY 1, 2
"""

JOIN_ASOF_TAP_FARE_SQL = EVENTS_SQL + """
, v AS (SELECT DISTINCT station_id, valid_from, fare_cents, product FROM fare_versions)
SELECT t.event_id, t.station_id, v.valid_from, v.fare_cents, v.product
FROM (SELECT * FROM events WHERE kind = 'tap_in' AND station_id IS NOT NULL) t
ASOF LEFT JOIN v ON v.station_id = t.station_id AND t.event_time >= v.valid_from
"""

SET_UNION_STATION_IDS_SQL = EVENTS_SQL + """
SELECT home_station AS station_id FROM accounts WHERE home_station IS NOT NULL
UNION SELECT station_id FROM events WHERE station_id IS NOT NULL
"""

SET_INTERSECT_PAYERS_CHANGED_SQL = EVENTS_SQL + """
SELECT account_id FROM events WHERE kind = 'pay'
INTERSECT
SELECT x FROM (SELECT after.account_id AS x FROM account_changes UNION ALL SELECT before.account_id FROM account_changes) WHERE x IS NOT NULL
"""

SET_EXCEPT_UNTAPPED_STATIONS_SQL = EVENTS_SQL + """
SELECT station_id FROM stations
EXCEPT SELECT station_id FROM events WHERE kind IN ('tap_in', 'tap_out')
"""

FN_DATETIME_PARTS_SQL = EVENTS_SQL + """
SELECT event_id, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(isodow(event_time) AS INTEGER) AS iso_dow, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       timezone('Europe/Berlin', event_time) AS local_ts, epoch_us(event_time) // 1000 AS epoch_ms
FROM events
"""

FN_JSON_PROPS_SQL = EVENTS_SQL + """
SELECT event_id, props->>'$.app_ver' AS app_ver, props->>'$.note' AS note,
       CAST(length(props->>'$.trace') AS INTEGER) AS trace_len
FROM events
"""

UDF_SCALAR_FARE_BAND_SQL = EVENTS_SQL + """
SELECT event_id, CASE WHEN amount_cents IS NULL THEN NULL WHEN amount_cents < 250 THEN 'low'
                      WHEN amount_cents < 400 THEN 'mid' ELSE 'high' END AS band
FROM events WHERE kind = 'pay'
"""

UDF_AGGREGATE_GEOMEAN_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS n, exp(avg(ln(amount_cents))) AS geomean
FROM events WHERE kind = 'pay' AND amount_cents > 0 GROUP BY 1
"""

DAILY_SLICE_REPORT_SQL = EVENTS_SQL + """
SELECT kind, count(*) AS events, '2025-06-14' AS day_label
FROM events
WHERE event_time >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-06-15 00:00:00+00'
GROUP BY kind
"""

REDELIVERY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_value FROM topic_messages),
r AS (SELECT topic, kafka_partition, count(*) AS records FROM topic_messages GROUP BY 1, 2),
x AS (
  SELECT topic, kafka_partition, count(*) AS n,
         count(*) FILTER (WHERE msg_value IS NULL) AS tombstones,
         count(*) FILTER (WHERE msg_value IS NOT NULL) - count(DISTINCT msg_value) AS retried
  FROM d GROUP BY 1, 2
)
SELECT r.topic, r.kafka_partition, r.records, r.records - x.n AS redelivered,
       CAST(x.retried AS BIGINT) AS retried, x.tombstones
FROM r JOIN x USING (topic, kafka_partition)
"""

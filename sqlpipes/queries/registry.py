"""Jobs over the job registry and the batch run log."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.functions import udfs
from sqlpipes.plans import batch
from sqlpipes.plans.templates import apply_to_tables
from sqlpipes.session import prepare
from sqlpipes.sources.tables import read_table


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "stream_jobs")


def fn_collection_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, elements and sorted keys of the registry's map and list columns."""
    j = _jobs(spark, data_dir)
    deps = F.col("dependent_jobs")
    return j.select(
        "job_name",
        F.size("job_args").alias("n_args"),
        F.when(deps.isNull(), 0).otherwise(F.size(deps)).alias("n_deps"),
        F.try_element_at(deps, F.lit(1)).alias("first_dep"),
        F.array_sort(F.array_distinct(F.coalesce(deps, F.array().cast("array<string>")))).alias("distinct_deps"),
        F.array_sort(F.map_keys("job_args")).alias("arg_keys"),
        F.map_contains_key("job_args", "jars").alias("has_jars"),
    )


def udf_table_job_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's argument map expanded by a table function, joined laterally."""
    j = _jobs(spark, data_dir)
    udfs.register_job_arg_rows(spark)
    return spark.sql(
        """
        SELECT j.job_name, t.arg_key, t.arg_value, t.is_param, t.param_name
        FROM {jobs} j, LATERAL job_arg_rows(j.job_args) t
        """,
        jobs=j,
    )


def stale_savepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savepoints of started jobs that no longer resume from a savepoint."""
    j = _jobs(spark, data_dir)
    cond = (
        (F.col("job_status") != "CREATED")
        & F.col("savepoint").isNotNull()
        & (F.col("savepoint") != "")
        & ~F.coalesce(F.col("resume_method") == "SAVEPOINT", F.lit(False))
    )
    return j.where(cond).select("job_name", "savepoint")


# A summary template: row count and time range of any table. The table, its
# time column and the label are parameters.
SUMMARY_TEMPLATE = """
SELECT :source AS source, count(*) AS row_count,
       min(IDENTIFIER(:ts)) AS first_ts, max(IDENTIFIER(:ts)) AS last_ts
FROM IDENTIFIER(:table)
"""

SUMMARY_TARGETS = [
    ("accounts", "created_at"),
    ("account_changes", "source_ts"),
    ("batch_runs", "started_at"),
    ("state_files", "modified_at"),
]


# What a summary is asked of without knowing that every table exists.
PROBED_TARGETS = [
    ("accounts", "created_at"),
    ("accounts_archive", "created_at"),
    ("batch_runs", "started_at"),
    ("batch_run", "started_at"),
]


def template_unknown_table(
    spark: SparkSession, data_dir: str, targets: list[tuple[str, str]] | None = None
) -> DataFrame:
    """The summary template applied table by table; one that doesn't exist is recorded as a failure, not as empty."""
    prepare(spark)
    parts = []
    for name, ts in targets or PROBED_TARGETS:
        try:
            app = {"source": name, "ts": ts, "table": f"summary_src_{name}"}
            row = apply_to_tables(spark, SUMMARY_TEMPLATE, [app], {app["table"]: read_table(spark, data_dir, name)})
            parts.append(row.select("source", F.lit(True).alias("applied"), "row_count", "first_ts", "last_ts"))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "source string, applied boolean, row_count bigint, first_ts timestamp, last_ts timestamp",
            ))
    return reduce(DataFrame.unionByName, parts)


def stream_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What resuming each streaming job would do now: the saved state it loads, or why it cannot load any."""
    jobs_ = _jobs(spark, data_dir).where(F.col("job_kind") == "STREAM")
    version = F.regexp_extract("path", r"^chk-([1-9][0-9]*)/_metadata\z", 1)
    latest = (
        read_table(spark, data_dir, "state_files")
        .select("job_dir", version.try_cast("decimal(38,0)").alias("_version"))
        .where(F.col("_version").isNotNull())
        .groupBy(F.col("job_dir").alias("checkpoint_job_id"))
        .agg(F.max("_version").alias("_version"))
    )
    j = jobs_.join(latest, "checkpoint_job_id", "left")

    def filled(name: str):
        return F.coalesce(F.col(name) != "", F.lit(False))

    method = F.coalesce("resume_method", F.lit(""))
    depends = F.coalesce(F.lower(F.try_element_at("job_args", F.lit("dependent_job"))) == "true", F.lit(False))
    action = (
        F.when(~F.col("job_status").isin("SUSPEND", "FAILED"), "refused")
        .when((method == "SAVEPOINT") & filled("savepoint"), "savepoint")
        .when(method == "SAVEPOINT", "empty_state")
        .when(method != "CHECKPOINT", "error")
        .when(filled("checkpoint_job_id") & F.col("_version").isNotNull(), "checkpoint")
        .when(filled("checkpoint_job_id"), "error")
        .when(depends, "stored")
        .otherwise("empty_state")
    )
    checkpoint = F.concat("checkpoint_job_id", F.lit("/chk-"), F.col("_version").cast("string"))
    path = F.when(F.col("action") == "savepoint", F.col("savepoint")).when(F.col("action") == "checkpoint", checkpoint)
    return j.withColumn("action", action).select("job_name", "action", path.alias("state_path"))


def template_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary template applied to four tables, one row per application."""
    prepare(spark)
    tables = {f"summary_src_{name}": read_table(spark, data_dir, name) for name, _ in SUMMARY_TARGETS}
    apps = [{"source": name, "ts": ts, "table": f"summary_src_{name}"} for name, ts in SUMMARY_TARGETS]
    return apply_to_tables(spark, SUMMARY_TEMPLATE, apps, tables)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "batch_runs")


def batch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch job: days run and finished, failures, running, mean step time."""
    return batch.run_health(_runs(spark, data_dir))


def daily_batch_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch job and run date: the step a rerun must start at."""
    return batch.resume_points(_runs(spark, data_dir))


TEMPLATE_UNKNOWN_TABLE_SQL = """
SELECT 'accounts' AS source, true AS applied, count(*) AS row_count, min(created_at) AS first_ts,
       max(created_at) AS last_ts FROM accounts
UNION ALL SELECT 'batch_runs', true, count(*), min(started_at), max(started_at) FROM batch_runs
UNION ALL SELECT 'accounts_archive', false, NULL, NULL, NULL
UNION ALL SELECT 'batch_run', false, NULL, NULL, NULL
"""

STREAM_RESTART_PLAN_SQL = """
WITH latest AS (
  SELECT job_dir, max(CAST(regexp_extract(path, '^chk-([1-9][0-9]*)/_metadata$', 1) AS HUGEINT)) AS n
  FROM state_files WHERE regexp_matches(path, '^chk-[1-9][0-9]*/_metadata$') GROUP BY 1
), plan AS (
  SELECT j.*, l.n, CASE
    WHEN job_status NOT IN ('SUSPEND', 'FAILED') THEN 'refused'
    WHEN resume_method = 'SAVEPOINT' THEN CASE WHEN coalesce(savepoint, '') = '' THEN 'empty_state' ELSE 'savepoint' END
    WHEN resume_method IS DISTINCT FROM 'CHECKPOINT' THEN 'error'
    WHEN coalesce(checkpoint_job_id, '') <> '' THEN CASE WHEN l.n IS NULL THEN 'error' ELSE 'checkpoint' END
    WHEN lower(job_args['dependent_job']) = 'true' THEN 'stored'
    ELSE 'empty_state' END AS action
  FROM stream_jobs j LEFT JOIN latest l ON l.job_dir = j.checkpoint_job_id WHERE job_kind = 'STREAM'
)
SELECT job_name, action, CASE action WHEN 'savepoint' THEN savepoint
                                     WHEN 'checkpoint' THEN checkpoint_job_id || '/chk-' || n END AS state_path
FROM plan
"""

JOB_ARGS_CHECK_SQL = """
WITH j AS (
  SELECT job_name, job_kind, job_args,
         coalesce(lower(job_args['dependent_job']) = 'true', false) AS dependent,
         CASE WHEN regexp_full_match(job_args['parallelism'], '[+-]?[0-9]+') THEN TRY_CAST(job_args['parallelism'] AS INTEGER) END AS parallelism,
         CASE WHEN regexp_full_match(job_args['stateRetentionHour'], '[+]?[0-9]+')
               AND TRY_CAST(job_args['stateRetentionHour'] AS INTEGER) > 0
              THEN TRY_CAST(job_args['stateRetentionHour'] AS INTEGER) END AS retention_hours,
         map_contains(job_args, 'stateRetentionHour') AS ret_set
  FROM stream_jobs
), e AS (
  SELECT *, list_filter([CASE WHEN job_kind = 'STREAM' AND parallelism IS NULL THEN 'no_parallelism' END,
                         CASE WHEN ret_set AND retention_hours IS NULL THEN 'bad_retention' END], lambda x: x IS NOT NULL) AS errors
  FROM j
)
SELECT job_name, dependent, parallelism, retention_hours,
       map_from_entries(list_transform(list_filter(map_entries(job_args), lambda x: starts_with(x.key, 'gp.')),
                                       lambda x: {'key': x.key[4:], 'value': x.value})) AS params,
       errors, job_kind = 'STREAM' AND len(errors) = 0 AND NOT dependent AS startable
FROM e
"""

FN_COLLECTION_JOBS_SQL = """
SELECT job_name, CAST(cardinality(job_args) AS INTEGER) AS n_args,
       CAST(coalesce(len(dependent_jobs), 0) AS INTEGER) AS n_deps,
       dependent_jobs[1] AS first_dep,
       list_sort(list_distinct(coalesce(dependent_jobs, []))) AS distinct_deps,
       list_sort(map_keys(job_args)) AS arg_keys, map_contains(job_args, 'jars') AS has_jars
FROM stream_jobs
"""

UDF_TABLE_JOB_ARGS_SQL = """
SELECT job_name, e.key AS arg_key, e.value AS arg_value, starts_with(e.key, 'gp.') AS is_param,
       CASE WHEN starts_with(e.key, 'gp.') THEN e.key[4:] END AS param_name
FROM (SELECT job_name, unnest(map_entries(job_args)) AS e FROM stream_jobs)
"""

STALE_SAVEPOINTS_SQL = """
SELECT job_name, savepoint FROM stream_jobs
WHERE job_status <> 'CREATED' AND savepoint IS NOT NULL AND savepoint <> ''
  AND (resume_method IS NULL OR resume_method <> 'SAVEPOINT')
"""

TEMPLATE_SUMMARY_SQL = """
SELECT 'accounts' AS source, count(*) AS row_count, min(created_at) AS first_ts, max(created_at) AS last_ts FROM accounts
UNION ALL SELECT 'account_changes', count(*), min(source_ts), max(source_ts) FROM account_changes
UNION ALL SELECT 'batch_runs', count(*), min(started_at), max(started_at) FROM batch_runs
UNION ALL SELECT 'state_files', count(*), min(modified_at), max(modified_at) FROM state_files
"""

_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM batch_runs ORDER BY run_id),
n AS (SELECT job_name, max(step_no) AS n FROM r GROUP BY 1)
"""

BATCH_RUN_HEALTH_SQL = _RUNS_SQL + """
, done AS (
  SELECT r.job_name, r.run_date FROM r JOIN n USING (job_name)
  WHERE run_status = 'SUCCEEDED' AND step_no BETWEEN 1 AND n.n
  GROUP BY r.job_name, r.run_date, n.n HAVING count(DISTINCT step_no) = n.n
)
SELECT job_name, count(DISTINCT run_date) AS days_run,
       (SELECT count(*) FROM done d WHERE d.job_name = r.job_name) AS days_done,
       count(*) FILTER (WHERE run_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE run_status = 'RUNNING') AS running,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE run_status = 'SUCCEEDED') / 1e6 AS mean_success_s,
       max(run_date) AS last_run_date
FROM r GROUP BY job_name
"""

DAILY_BATCH_STEPS_SQL = _RUNS_SQL + """
, days AS (SELECT DISTINCT r.job_name, r.run_date, n.n FROM r JOIN n USING (job_name)),
steps AS (SELECT job_name, run_date, unnest(range(1, n + 1)) AS step_no FROM days),
fin AS (SELECT DISTINCT job_name, run_date, step_no FROM r WHERE run_status = 'SUCCEEDED'),
prog AS (
  SELECT s.job_name, s.run_date,
         CAST(min(s.step_no) FILTER (WHERE f.step_no IS NULL) AS INTEGER) AS resume_step,
         CAST(count(f.step_no) AS INTEGER) AS done_steps
  FROM steps s LEFT JOIN fin f USING (job_name, run_date, step_no) GROUP BY 1, 2
)
SELECT p.*, (SELECT arg_max(run_status, (started_at, run_id)) FROM r
             WHERE r.job_name = p.job_name AND r.run_date = p.run_date AND r.step_no = p.resume_step) AS last_status
FROM prog p
"""

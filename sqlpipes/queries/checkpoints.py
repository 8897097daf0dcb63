"""Audits of the checkpoint store: complete versions, live, kept and orphan folders.

The store is given as a file listing (``state_files``), the shared files each
complete checkpoint names (``state_refs``) and the job registry
(``stream_jobs``). Every job here returns a table; none deletes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.session import prepare
from sqlpipes.sources.tables import read_table

METADATA_PATH = r"^chk-([0-9]+)/_metadata$"
CHK_DIR = r"^chk-([0-9]+)/"


def complete_version(path: Column) -> Column:
    """N for a path exactly 'chk-N/_metadata' with N > 0, else NULL."""
    n = F.expr(f"try_cast(regexp_extract(path, '{METADATA_PATH}', 1) AS INT)")
    return F.when(path.rlike(METADATA_PATH) & (n > 0), n)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def latest_versions(files: DataFrame) -> DataFrame:
    """Per job_dir: latest complete version (NULL if none) and their count."""
    v = files.withColumn("_v", complete_version(F.col("path")))
    return v.groupBy("job_dir").agg(
        F.max("_v").alias("latest_version"), F.count_distinct("_v").cast("int").alias("complete_versions")
    )


def live_folders(jobs: DataFrame) -> DataFrame:
    """Folders of the current and earlier runs of jobs that are not just created."""
    active = jobs.where(F.col("job_status") != "CREATED")
    ids = active.select(F.col("job_id").alias("job_dir")).union(active.select(F.col("checkpoint_job_id").alias("job_dir")))
    return ids.where(F.col("job_dir").isNotNull() & (F.col("job_dir") != "")).distinct()


def used_names(latest: DataFrame, live: DataFrame, refs: DataFrame) -> DataFrame:
    """Shared file names named by each live folder's latest complete checkpoint."""
    lv = latest.join(live, "job_dir").where(F.col("latest_version").isNotNull())
    r = refs.join(lv, (refs["job_dir"] == lv["job_dir"]) & (refs["chk_version"] == lv["latest_version"]), "left_semi")
    return r.select("file_name").distinct()


def classify_folders(files: DataFrame, refs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every folder with its state (live, kept, orphan), size and latest version."""
    latest = latest_versions(files)
    live = live_folders(jobs)
    used = used_names(latest, live, refs)
    shared = files.where(F.col("path").startswith("shared/")).select("job_dir", base_name(F.col("path")).alias("file_name"))
    keeps = shared.join(used, "file_name", "left_semi").select("job_dir").distinct().withColumn("_kept", F.lit(True))
    sizes = files.groupBy("job_dir").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("path").startswith("shared/"), F.col("size_bytes"))), F.lit(0)).alias("shared_bytes"),
    )
    out = (
        sizes.join(latest, "job_dir")
        .join(live.withColumn("_live", F.lit(True)), "job_dir", "left")
        .join(keeps, "job_dir", "left")
    )
    state = F.when(F.col("_live"), "live").when(F.col("_kept"), "kept").otherwise("orphan")
    return out.select("job_dir", state.alias("state"), "files", "bytes", "shared_bytes", "latest_version")


def _tables(spark: SparkSession, data_dir: str):
    prepare(spark)
    return (
        read_table(spark, data_dir, "state_files"),
        read_table(spark, data_dir, "state_refs"),
        read_table(spark, data_dir, "stream_jobs"),
    )


def latest_complete_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state folder: latest complete version, count, and its path."""
    files, _, _ = _tables(spark, data_dir)
    latest = latest_versions(files)
    path = F.when(
        F.col("latest_version").isNotNull(), F.concat("job_dir", F.lit("/chk-"), F.col("latest_version").cast("string"))
    )
    return latest.select("job_dir", "latest_version", "complete_versions", path.alias("latest_path"))


def orphan_checkpoint_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders that may be deleted, with their file count and bytes."""
    files, refs, jobs = _tables(spark, data_dir)
    c = classify_folders(files, refs, jobs)
    return c.where(F.col("state") == "orphan").select("job_dir", "files", "bytes")


def checkpoint_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state folder classified as live, kept or orphan, with sizes."""
    files, refs, jobs = _tables(spark, data_dir)
    return classify_folders(files, refs, jobs)


def fn_extract_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint store paths parsed into area, version and base name."""
    files, _, _ = _tables(spark, data_dir)
    p = F.col("path")
    first = F.substring_index(p, "/", 1)
    is_chk = first.rlike(r"^chk-[0-9]+$")
    version = F.when(is_chk, F.expr("try_cast(substring(substring_index(path, '/', 1), 5) AS INT)"))
    area = (
        F.when(p.rlike(METADATA_PATH), "metadata")
        .when(p.rlike(CHK_DIR), "checkpoint")
        .when(p.startswith("shared/"), "shared")
        .when(p.startswith("taskowned/"), "taskowned")
        .otherwise("other")
    )
    return files.select("job_dir", "path", area.alias("area"), version.alias("version"), base_name(p).alias("base_name"))


_VERSIONS_SQL = """
WITH v AS (
  SELECT job_dir, CASE WHEN regexp_full_match(path, 'chk-[0-9]+/_metadata')
                        AND TRY_CAST(regexp_extract(path, '^chk-([0-9]+)/', 1) AS INTEGER) > 0
                       THEN TRY_CAST(regexp_extract(path, '^chk-([0-9]+)/', 1) AS INTEGER) END AS n
  FROM state_files
), latest AS (
  SELECT job_dir, max(n) AS latest_version, CAST(count(DISTINCT n) AS INTEGER) AS complete_versions FROM v GROUP BY 1
), live AS (
  SELECT DISTINCT d AS job_dir FROM (
    SELECT job_id AS d FROM stream_jobs WHERE job_status <> 'CREATED'
    UNION ALL SELECT checkpoint_job_id FROM stream_jobs WHERE job_status <> 'CREATED')
  WHERE d IS NOT NULL AND d <> ''
), used AS (
  SELECT DISTINCT r.file_name FROM state_refs r JOIN latest l ON r.job_dir = l.job_dir AND r.chk_version = l.latest_version
  WHERE l.job_dir IN (SELECT job_dir FROM live)
), kept AS (
  SELECT DISTINCT job_dir FROM state_files
  WHERE starts_with(path, 'shared/') AND split_part(path, '/', -1) IN (SELECT file_name FROM used)
), report AS (
  SELECT f.job_dir,
         CASE WHEN f.job_dir IN (SELECT job_dir FROM live) THEN 'live'
              WHEN f.job_dir IN (SELECT job_dir FROM kept) THEN 'kept' ELSE 'orphan' END AS state,
         count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE starts_with(path, 'shared/')), 0) AS BIGINT) AS shared_bytes,
         any_value(l.latest_version) AS latest_version
  FROM state_files f JOIN latest l USING (job_dir) GROUP BY f.job_dir
)
"""

LATEST_COMPLETE_CHECKPOINT_SQL = _VERSIONS_SQL + """
SELECT job_dir, latest_version, complete_versions,
       CASE WHEN latest_version IS NOT NULL THEN job_dir || '/chk-' || latest_version END AS latest_path
FROM latest
"""

CHECKPOINT_STORAGE_REPORT_SQL = _VERSIONS_SQL + "SELECT * FROM report"

ORPHAN_CHECKPOINT_DIRS_SQL = _VERSIONS_SQL + "SELECT job_dir, files, bytes FROM report WHERE state = 'orphan'"


CHECKPOINT_GROWTH_DAILY_SQL = """
SELECT job_dir, CAST(modified_at AS DATE) AS added_date, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM state_files GROUP BY 1, 2
"""


def checkpoint_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes added to each state folder per UTC day."""
    prepare(spark)
    return read_table(spark, data_dir, "state_files").groupBy("job_dir", F.to_date("modified_at").alias("added_date")).agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )

"""DuckDB SQL stating what the acquisition and monitoring jobs return (tests of the Spark jobs).

OUTCOMES_SQL needs a ``first_links(page_id, href, url)`` view next to the
tables, since HTML tokenising has no SQL form; the rest read the tables only.
"""

_UTC = "timezone('UTC', {})"

SNAPSHOT_KEY_SQL = """
SELECT d.download_id, d.page_id,
  'registry/year=' || strftime(timezone('UTC', p.fetched_at), '%Y') || '/month=' || strftime(timezone('UTC', p.fetched_at), '%b')
  || '/day=' || strftime(timezone('UTC', p.fetched_at), '%d') || '/FRA_registry_'
  || strftime(timezone('UTC', p.fetched_at), '%Y-%m-%d') || '.csv' AS object_key
FROM file_downloads d JOIN registry_pages p USING (page_id) WHERE d.http_status = 200
"""

DOWNLOAD_RETRY_SUMMARY_SQL = """
WITH r AS (SELECT d.*, row_number() OVER (PARTITION BY page_id ORDER BY requested_at DESC, download_id DESC) AS rn
           FROM file_downloads d),
g AS (SELECT page_id, count(*) AS attempts,
        count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS failed_attempts,
        min(requested_at) AS first_at, max(requested_at) AS last_at,
        coalesce(bool_or(http_status BETWEEN 200 AND 399), false) AS succeeded
      FROM file_downloads GROUP BY page_id)
SELECT g.page_id, p.section, g.attempts, g.failed_attempts, g.first_at, g.last_at, r.http_status AS last_status, g.succeeded
FROM g JOIN registry_pages p USING (page_id) JOIN r ON r.page_id = g.page_id AND r.rn = 1
"""

ERROR_ALARM_SQL = """
WITH q AS (
  SELECT fetched_at AS ts, http_status FROM registry_pages
  UNION ALL SELECT requested_at, http_status FROM file_downloads),
w AS (SELECT date_trunc('minute', timezone('UTC', ts)) AS s,
        count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS errors, count(*) AS requests
      FROM q GROUP BY 1)
SELECT s AS window_start, s + INTERVAL 1 MINUTE AS window_end, errors, requests FROM w WHERE errors >= 1
"""

_EVENTS = """
WITH e AS (SELECT DISTINCT event_id, ts, account, region, detail.job_name AS job_name, detail.job_run_id AS job_run_id,
             detail.catalog_id AS catalog_id, detail.state AS state, detail.error_message AS error_message
           FROM job_events)
"""

FAILURE_ALERTS_SQL = _EVENTS + """
SELECT event_id, ts, job_name, job_run_id,
  'Job ' || coalesce(job_name, 'unknown') || ' failed in account ' || coalesce(account, 'unknown')
  || ', region ' || coalesce(region, 'unknown') || '. Run ' || coalesce(job_run_id, 'unknown')
  || ' in catalog ' || coalesce(catalog_id, 'unknown') || ' ended with state ' || coalesce(state, 'unknown')
  || '. Reason: ' || coalesce(error_message, 'unknown') || '.' AS message
FROM e WHERE state = 'FAILED'
"""

DEDUP_JOB_EVENTS_SQL = _EVENTS + "SELECT event_id, ts, job_name, job_run_id, state, error_message FROM e"

JOB_RUN_SUMMARY_SQL = _EVENTS + """
, ln AS (SELECT job_run_id, job_name FROM (
    SELECT *, row_number() OVER (PARTITION BY job_run_id ORDER BY ts DESC, event_id DESC) AS rn FROM e) WHERE rn = 1),
st AS (SELECT job_run_id, min(ts) FILTER (WHERE state = 'RUNNING') AS started_at FROM e GROUP BY job_run_id),
fin AS (SELECT job_run_id, ts AS ended_at, state AS final_state, error_message FROM (
    SELECT *, row_number() OVER (PARTITION BY job_run_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM e WHERE state IS DISTINCT FROM 'RUNNING') WHERE rn = 1)
SELECT ln.job_run_id, ln.job_name, st.started_at, fin.ended_at, fin.final_state,
  (epoch_us(fin.ended_at) - epoch_us(st.started_at)) / 1e6 AS duration_seconds, fin.error_message
FROM ln JOIN st ON ln.job_run_id IS NOT DISTINCT FROM st.job_run_id
LEFT JOIN fin ON ln.job_run_id IS NOT DISTINCT FROM fin.job_run_id
"""

OUTCOMES_SQL = """
WITH last AS (
  SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY page_id ORDER BY requested_at DESC, download_id DESC) AS rn,
                        count(*) OVER (PARTITION BY page_id) AS attempts
                 FROM file_downloads d) WHERE rn = 1),
o AS (
  SELECT p.page_id, p.section, p.fetched_at,
    CASE WHEN NOT (coalesce(p.http_status BETWEEN 200 AND 399, false) AND p.body IS NOT NULL) THEN 'page_failed'
         WHEN f.href IS NULL THEN 'no_link'
         WHEN l.download_id IS NULL OR NOT coalesce(l.http_status BETWEEN 200 AND 399, false) THEN 'download_failed'
         ELSE 'stored' END AS outcome,
    p.error, p.http_status, f.url, l.download_id, l.http_status AS dstatus, l.error AS derror, coalesce(l.attempts, 0) AS attempts
  FROM registry_pages p LEFT JOIN first_links f USING (page_id) LEFT JOIN last l USING (page_id)),
k AS (
  SELECT *, 'registry/year=' || strftime(timezone('UTC', fetched_at), '%Y') || '/month='
    || strftime(timezone('UTC', fetched_at), '%b') || '/day=' || strftime(timezone('UTC', fetched_at), '%d')
    || '/FRA_registry_' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d') || '.csv' AS key
  FROM o)
SELECT page_id, section, outcome, attempts,
  CASE outcome WHEN 'no_link' THEN 404 WHEN 'stored' THEN 200 ELSE 500 END AS status_code,
  CASE WHEN outcome = 'page_failed' THEN NULL ELSE url END AS url,
  CASE WHEN outcome = 'stored' THEN key END AS object_key,
  CASE WHEN outcome = 'page_failed' THEN 'Request failed: ' || coalesce(error, CAST(http_status AS VARCHAR))
       WHEN outcome = 'no_link' THEN 'Link not found'
       WHEN download_id IS NULL THEN 'Request failed: no download'
       WHEN outcome = 'download_failed' THEN 'Request failed: ' || coalesce(derror, CAST(dstatus AS VARCHAR))
       ELSE 'Stored: ' || key END AS body
FROM k
"""

ACQUISITION_HEALTH_SQL = """
SELECT section, count(*) AS runs,
  count(*) FILTER (WHERE outcome = 'stored') AS stored,
  count(*) FILTER (WHERE outcome = 'page_failed') AS page_failed,
  count(*) FILTER (WHERE outcome = 'no_link') AS no_link,
  count(*) FILTER (WHERE outcome = 'download_failed') AS download_failed,
  sum(greatest(attempts - 1, 0)) AS retries
FROM outcomes GROUP BY section
"""

-- block_interval_stats_monthly: reference result for DuckDB over the tables registered as views.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS BIGINT) END AS number, CASE WHEN regexp_full_match(trim(timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ts FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')),
per AS (SELECT number, min(ts) AS ts FROM b WHERE number IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
g AS (SELECT ts, ts - lag(ts) OVER (ORDER BY number) AS gap FROM per)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, count(*) AS intervals, CAST(sum(gap) AS DOUBLE) / count(*) AS avg_gap, max(gap) AS max_gap
FROM g WHERE gap IS NOT NULL GROUP BY 1 ORDER BY 1

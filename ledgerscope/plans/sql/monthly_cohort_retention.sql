-- monthly_cohort_retention: reference result for DuckDB over the tables registered as views.
WITH active AS (
  SELECT DISTINCT address, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month
  FROM (SELECT CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts, unnest([from_address, to_address]) AS address FROM txs)
  WHERE ts IS NOT NULL AND address IS NOT NULL),
cohort AS (SELECT address, min(month) AS cohort_month FROM active GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, month, count(*) AS active_addresses, any_value(cohort_size) AS cohort_size,
       count(*) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM active JOIN cohort USING (address) JOIN size USING (cohort_month) GROUP BY 1, 2 ORDER BY 1, 2

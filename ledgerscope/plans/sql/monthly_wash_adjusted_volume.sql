-- monthly_wash_adjusted_volume: reference result for DuckDB over the tables registered as views.
WITH tx AS (
  SELECT from_address, to_address, CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs),
ok AS (SELECT *, from_address <> to_address AND value > 0 AS between_two FROM tx WHERE bn IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL),
judged AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, value, coalesce(from_address = to_address, false) AS to_itself,
         coalesce(between_two, false) AND EXISTS (
           SELECT 1 FROM ok o WHERE o.between_two AND o.from_address = t.to_address AND o.to_address = t.from_address
           AND abs(o.ts - t.ts) <= 86400) AS answered
  FROM ok t),
sums AS (
  SELECT month, sum(value) AS total, coalesce(sum(value) FILTER (to_itself), 0) AS itself,
         coalesce(sum(value) FILTER (answered), 0) AS round_trip
  FROM judged GROUP BY 1)
SELECT month, CAST(total AS DECIMAL(38,0)) AS total_value, CAST(itself AS DECIMAL(38,0)) AS self_value,
       CAST(round_trip AS DECIMAL(38,0)) AS round_trip_value,
       CAST(total - itself - round_trip AS DECIMAL(38,0)) AS remaining_value
FROM sums ORDER BY 1

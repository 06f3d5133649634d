-- gas_price_by_block_fullness: reference result for DuckDB over the tables registered as views.
WITH b AS (
  SELECT hash, CASE WHEN regexp_full_match(trim(gas_used), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas_used) AS BIGINT) END AS used, CASE WHEN regexp_full_match(trim(gas_limit), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas_limit) AS BIGINT) END AS most, CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+') AND TRY_CAST(trim("timestamp") AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim("timestamp") AS BIGINT) END AS ts FROM blocks),
usable AS (
  SELECT hash, any_value(CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE)) AS month,
         any_value(CAST(greatest(0, least(9, CAST(used AS HUGEINT) * 10 // most)) AS INTEGER)) AS fullness_tenth
  FROM b WHERE used IS NOT NULL AND most > 0 AND ts IS NOT NULL GROUP BY hash),
price AS (SELECT block_hash, CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS price FROM txs)
SELECT month, fullness_tenth, count(DISTINCT hash) AS blocks, count(price) AS transactions,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_gas_price
FROM usable LEFT JOIN price ON hash = block_hash GROUP BY 1, 2 ORDER BY 1, 2

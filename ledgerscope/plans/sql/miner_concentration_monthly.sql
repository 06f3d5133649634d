-- miner_concentration_monthly: reference result for DuckDB over the tables registered as views.
WITH blk AS (
  SELECT DISTINCT ON (hash) * FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')),
b AS (SELECT miner, CASE WHEN regexp_full_match(trim(timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ts FROM blk),
per AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, miner, count(*) AS blocks FROM b WHERE ts IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT *, CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month) AS share,
              row_number() OVER (PARTITION BY month ORDER BY blocks DESC, miner) AS rn FROM per)
SELECT month, CAST(sum(blocks) AS BIGINT) AS blocks, count(*) AS miners, sum(share * share) AS hhi,
       max(miner) FILTER (WHERE rn = 1) AS top_miner, max(share) FILTER (WHERE rn = 1) AS top_share
FROM sh GROUP BY 1 ORDER BY 1

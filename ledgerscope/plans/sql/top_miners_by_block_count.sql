-- top_miners_by_block_count: reference result for DuckDB over the tables registered as views.
WITH blk AS (
  SELECT DISTINCT ON (hash) * FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')),
per AS (SELECT miner, count(*) AS blocks FROM blk GROUP BY 1)
SELECT miner, blocks, CAST(blocks AS DOUBLE) / (SELECT count(*) FROM blk) AS share
FROM per ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10

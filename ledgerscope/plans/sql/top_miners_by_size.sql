-- top_miners_by_size: reference result for DuckDB over the tables registered as views.
SELECT miner, CAST(sum(size) AS BIGINT) AS total_size
FROM (SELECT miner, CASE WHEN regexp_full_match(trim(size), '[+-]?[0-9]+') THEN TRY_CAST(trim(size) AS BIGINT) END AS size FROM blocks WHERE hash IS NULL OR hash <> 'hash')
WHERE size IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10

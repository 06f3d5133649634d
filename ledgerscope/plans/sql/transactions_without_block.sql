-- transactions_without_block: reference result for DuckDB over the tables registered as views.
SELECT hash, block_hash, count(*) AS rows FROM txs
WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}') AND (block_hash IS NULL OR block_hash NOT IN (SELECT hash FROM blocks WHERE hash IS NOT NULL))
GROUP BY 1, 2 ORDER BY 1, 2

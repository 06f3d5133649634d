-- block_transaction_count_check: reference result for DuckDB over the tables registered as views.
WITH blk AS (
  SELECT DISTINCT ON (hash) * FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')),
d AS (SELECT hash, CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS BIGINT) END AS number, CASE WHEN regexp_full_match(trim(transaction_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS declared FROM blk),
a AS (SELECT block_hash, count(DISTINCT hash) AS actual FROM txs WHERE block_hash IS NOT NULL GROUP BY 1)
SELECT d.hash AS block_hash, d.number, d.declared, coalesce(a.actual, 0) AS actual
FROM d LEFT JOIN a ON a.block_hash = d.hash
WHERE d.declared IS NOT NULL AND d.declared <> coalesce(a.actual, 0) ORDER BY 1

-- block_chain_segments: reference result for DuckDB over the tables registered as views.
WITH RECURSIVE b AS (
  SELECT hash, any_value(parent_hash) AS parent, any_value(CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS BIGINT) END) AS number FROM blocks
  WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}') GROUP BY hash),
-- a block has one parent, so every segment is a tree and its root names it
up AS (
  SELECT hash, hash AS root FROM b WHERE parent IS NULL OR parent NOT IN (SELECT hash FROM b)
  UNION ALL
  SELECT b.hash, up.root FROM up JOIN b ON b.parent = up.hash)
SELECT min(hash) AS segment, count(*) AS blocks, min(number) AS first_number, max(number) AS last_number,
       count(*) FILTER (hash NOT IN (SELECT parent FROM b WHERE parent IS NOT NULL)) AS tips
FROM up JOIN b USING (hash) GROUP BY root ORDER BY 1

-- read_block_export: reference result for DuckDB over the tables registered as views.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS f
  FROM export_lines WHERE starts_with(file, 'blocks/'))
SELECT file, line_no, CASE WHEN regexp_full_match(trim(nullif(f[1], '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(nullif(f[1], '')) AS BIGINT) END AS number, nullif(f[2], '') AS hash, nullif(f[10], '') AS miner,
       CASE WHEN regexp_full_match(trim(nullif(f[13], '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(nullif(f[13], '')) AS BIGINT) END AS size, CASE WHEN regexp_full_match(trim(nullif(f[17], '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(f[17], '')) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(nullif(f[17], '')) AS BIGINT) END AS timestamp
FROM l WHERE len(f) = 19 AND f[2] <> 'hash' ORDER BY 1, 2

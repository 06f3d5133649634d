-- ledger_tables_from_exports: reference result for DuckDB over the tables registered as views.
WITH l AS (SELECT split_part(file, '/', 1) AS dataset, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS f FROM export_lines),
judged AS (
  SELECT dataset, f, CASE
    WHEN len(f) = 1 AND f[1] = '' THEN 'blank'
    WHEN len(f) <> CASE dataset WHEN 'transactions' THEN 15 WHEN 'blocks' THEN 19 ELSE 6 END THEN 'field_count'
    WHEN CASE dataset WHEN 'transactions' THEN f[1] = 'hash' WHEN 'blocks' THEN f[2] = 'hash' ELSE f[1] = 'address' END THEN 'header'
    ELSE 'loaded' END AS outcome
  FROM l WHERE dataset IN ('transactions', 'blocks', 'contracts')),
timed AS (
  SELECT dataset, outcome, CASE WHEN outcome = 'loaded' AND dataset = 'transactions' THEN CASE WHEN regexp_full_match(trim(f[12]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[12]) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(f[12]) AS BIGINT) END
                                WHEN outcome = 'loaded' AND dataset = 'blocks' THEN CASE WHEN regexp_full_match(trim(f[17]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[17]) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(f[17]) AS BIGINT) END END AS ts FROM judged)
SELECT dataset, outcome, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, count(*) AS lines FROM timed GROUP BY 1, 2, 3

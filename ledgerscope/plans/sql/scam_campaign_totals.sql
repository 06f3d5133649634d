-- scam_campaign_totals: reference result for DuckDB over the tables registered as views.
WITH RECURSIVE listed AS (
  SELECT DISTINCT report_key, address FROM (SELECT report_key, unnest(addresses) AS address FROM scam_reports)
  WHERE address IS NOT NULL),
links AS (SELECT DISTINCT a.report_key AS one, b.report_key AS other FROM listed a JOIN listed b USING (address)),
reach AS (
  SELECT report_key AS one, report_key AS other FROM scam_reports
  UNION
  SELECT r.one, l.other FROM reach r JOIN links l ON r.other = l.one),
campaign_of AS (SELECT one AS report_key, min(other) AS campaign FROM reach GROUP BY 1),
members AS (SELECT DISTINCT c.campaign, l.address FROM listed l JOIN campaign_of c USING (report_key)),
tx AS (
  SELECT to_address, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value
  FROM txs WHERE CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END IS NOT NULL),
paid AS (
  SELECT campaign, count(*) AS payments, sum(value) AS total
  FROM tx JOIN members ON tx.to_address = members.address WHERE value IS NOT NULL GROUP BY 1)
SELECT c.campaign, count(*) AS reports,
       (SELECT count(*) FROM members m WHERE m.campaign = c.campaign) AS addresses,
       coalesce(any_value(p.payments), 0) AS payments,
       CAST(coalesce(any_value(p.total), 0) AS DECIMAL(38,0)) AS total_value
FROM campaign_of c LEFT JOIN paid p ON p.campaign = c.campaign GROUP BY c.campaign ORDER BY 1

-- Count and percent of each status that occurs, per month and family, over current_tickets.
WITH counts AS (
  SELECT period, 'sla' AS family, sla_status AS status, count(*) AS n FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'h72', status_72h, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'fcr', fcr_status, count(*) FROM current_tickets GROUP BY ALL
)
SELECT period, family, status, CAST(n AS BIGINT) AS tickets, 100.0 * n / sum(n) OVER (PARTITION BY period, family) AS pct FROM counts

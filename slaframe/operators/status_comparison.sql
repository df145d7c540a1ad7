-- Twelve status counts of each month beside the previous month's, over current_tickets.
WITH months AS (SELECT DISTINCT period FROM current_tickets),
pairs AS (SELECT m.period FROM months m JOIN months b ON b.period = CAST(m.period - INTERVAL 1 MONTH AS DATE)),
fam AS (SELECT * FROM (VALUES ('sla'), ('h72'), ('fcr')) f(family) CROSS JOIN (VALUES ('within'), ('over'), ('unknown'), ('open')) s(status)),
counts AS (
  SELECT period, 'sla' AS family, sla_status AS status, count(*) AS n FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'h72', status_72h, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'fcr', fcr_status, count(*) FROM current_tickets GROUP BY ALL
)
SELECT p.period, f.family, f.status, CAST(coalesce(b.n, 0) AS BIGINT) AS previous, CAST(coalesce(c.n, 0) AS BIGINT) AS current
FROM pairs p CROSS JOIN fam f
LEFT JOIN counts c ON c.period = p.period AND c.family = f.family AND c.status = f.status
LEFT JOIN counts b ON b.period = CAST(p.period - INTERVAL 1 MONTH AS DATE) AND b.family = f.family AND b.status = f.status

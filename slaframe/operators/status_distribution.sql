-- Twelve status counts per month, zeros included, over current_tickets.
WITH fam AS (
  SELECT * FROM (VALUES ('sla'), ('h72'), ('fcr')) f(family)
  CROSS JOIN (VALUES ('within', 1), ('over', 2), ('unknown', 3), ('open', 4)) s(status, ordinal)
),
months AS (SELECT DISTINCT period FROM current_tickets),
counts AS (
  SELECT period, 'sla' AS family, sla_status AS status, count(*) AS n FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'h72', status_72h, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'fcr', fcr_status, count(*) FROM current_tickets GROUP BY ALL
)
SELECT m.period, f.family, f.status, CAST(f.ordinal AS INT) AS ordinal, CAST(coalesce(c.n, 0) AS BIGINT) AS tickets
FROM months m CROSS JOIN fam f
LEFT JOIN counts c ON c.period = m.period AND c.family = f.family AND c.status = f.status

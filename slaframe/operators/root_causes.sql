-- Most frequent request among breaches and among tickets over 72 hours per month, over current_tickets.
WITH months AS (SELECT DISTINCT period FROM current_tickets),
b AS (SELECT period, request, count(*) AS n FROM current_tickets WHERE sla_status = 'over' GROUP BY ALL),
d AS (SELECT period, request, count(*) AS n FROM current_tickets WHERE status_72h = 'over' GROUP BY ALL),
bt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, request COLLATE "C") AS k FROM b) WHERE k = 1),
dt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, request COLLATE "C") AS k FROM d) WHERE k = 1)
SELECT m.period, coalesce(bt.request, '-') AS breach_cause, CAST(coalesce(bt.n, 0) AS BIGINT) AS breach_count,
  coalesce(dt.request, '-') AS delay_cause, CAST(coalesce(dt.n, 0) AS BIGINT) AS delay_count
FROM months m LEFT JOIN bt USING (period) LEFT JOIN dt USING (period)

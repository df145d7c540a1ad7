-- The first of breaches, open backlog or over-72-hour tickets that rose, with its cause, over current_tickets.
WITH monthly AS (
  SELECT period, count(*) AS total, count(DISTINCT customer) AS customers,
    count(*) FILTER (WHERE sla_status = 'within') AS sla_within, count(*) FILTER (WHERE sla_status = 'over') AS sla_over,
    count(*) FILTER (WHERE sla_status = 'unknown') AS sla_unknown, count(*) FILTER (WHERE sla_status = 'open') AS open,
    count(*) FILTER (WHERE status_72h = 'within') AS h72_within, count(*) FILTER (WHERE status_72h = 'over') AS h72_over,
    count(*) FILTER (WHERE status_72h = 'unknown') AS h72_unknown,
    count(*) FILTER (WHERE fcr_status = 'within') AS fcr_within, count(*) FILTER (WHERE fcr_status = 'over') AS fcr_over
  FROM current_tickets GROUP BY period
),
rated AS (
  SELECT *, sla_within + sla_over AS sla_judged, fcr_within + fcr_over AS fcr_judged,
    CASE WHEN sla_within + sla_over = 0 THEN 0.0 ELSE 100.0 * sla_within / (sla_within + sla_over) END AS sla_rate,
    CASE WHEN fcr_within + fcr_over = 0 THEN 0.0 ELSE 100.0 * fcr_within / (fcr_within + fcr_over) END AS fcr_rate
  FROM monthly
),
pairs AS (
  SELECT c.period, c.* EXCLUDE (period) , p.total AS p_total, p.customers AS p_customers, p.sla_within AS p_sla_within,
    p.sla_over AS p_sla_over, p.sla_unknown AS p_sla_unknown, p.open AS p_open, p.sla_judged AS p_sla_judged,
    p.sla_rate AS p_sla_rate, p.h72_within AS p_h72_within, p.h72_over AS p_h72_over, p.h72_unknown AS p_h72_unknown,
    p.fcr_within AS p_fcr_within, p.fcr_judged AS p_fcr_judged, p.fcr_rate AS p_fcr_rate
  FROM rated c JOIN rated p ON p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
),
b AS (SELECT period, request, count(*) AS n FROM current_tickets WHERE sla_status = 'over' GROUP BY ALL),
d AS (SELECT period, request, count(*) AS n FROM current_tickets WHERE status_72h = 'over' GROUP BY ALL),
bt AS (SELECT period, request FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, request COLLATE "C") AS k FROM b) WHERE k = 1),
dt AS (SELECT period, request FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, request COLLATE "C") AS k FROM d) WHERE k = 1)
SELECT p.period,
  CASE WHEN sla_over > p_sla_over THEN 'breaches' WHEN open > p_open THEN 'open' WHEN h72_over > p_h72_over THEN 'over_72h' ELSE 'none' END AS concern,
  CASE WHEN sla_over > p_sla_over THEN coalesce(bt.request, '-') WHEN open > p_open OR h72_over > p_h72_over THEN coalesce(dt.request, '-') END AS cause,
  CAST(CASE WHEN sla_over > p_sla_over THEN p_sla_over WHEN open > p_open THEN p_open WHEN h72_over > p_h72_over THEN p_h72_over END AS BIGINT) AS previous,
  CAST(CASE WHEN sla_over > p_sla_over THEN sla_over WHEN open > p_open THEN open WHEN h72_over > p_h72_over THEN h72_over END AS BIGINT) AS current
FROM pairs p LEFT JOIN bt USING (period) LEFT JOIN dt USING (period)

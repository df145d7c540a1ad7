-- Fourteen KPIs of each month beside the previous month's, over current_tickets.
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
long AS (
  SELECT period, 'total' AS metric, p_total AS previous, total AS current FROM pairs
  UNION ALL SELECT period, 'customers', p_customers, customers FROM pairs
  UNION ALL SELECT period, 'sla_within', p_sla_within, sla_within FROM pairs
  UNION ALL SELECT period, 'sla_over', p_sla_over, sla_over FROM pairs
  UNION ALL SELECT period, 'sla_unknown', p_sla_unknown, sla_unknown FROM pairs
  UNION ALL SELECT period, 'open', p_open, open FROM pairs
  UNION ALL SELECT period, 'sla_judged', p_sla_judged, sla_judged FROM pairs
  UNION ALL SELECT period, 'sla_rate', p_sla_rate, sla_rate FROM pairs
  UNION ALL SELECT period, 'h72_within', p_h72_within, h72_within FROM pairs
  UNION ALL SELECT period, 'h72_over', p_h72_over, h72_over FROM pairs
  UNION ALL SELECT period, 'h72_unknown', p_h72_unknown, h72_unknown FROM pairs
  UNION ALL SELECT period, 'fcr_within', p_fcr_within, fcr_within FROM pairs
  UNION ALL SELECT period, 'fcr_judged', p_fcr_judged, fcr_judged FROM pairs
  UNION ALL SELECT period, 'fcr_rate', p_fcr_rate, fcr_rate FROM pairs
)
SELECT period, metric, CAST(previous AS DOUBLE) AS previous, CAST(current AS DOUBLE) AS current,
  CAST(current AS DOUBLE) - CAST(previous AS DOUBLE) AS difference,
  CASE WHEN metric IN ('sla_rate', 'fcr_rate') THEN NULL
       WHEN previous = 0 AND current = 0 THEN 0.0 WHEN previous = 0 THEN NULL
       ELSE 100.0 * (current - previous) / previous END AS pct_change
FROM long

-- Six change rules between each month and the previous one, over current_tickets.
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
rules AS (
  SELECT period, 1 AS ordinal, 'volume' AS rule, CASE WHEN total < p_total THEN 'improved' WHEN total > p_total THEN 'worsened' END AS direction, CAST(total - p_total AS DOUBLE) AS difference FROM pairs
  UNION ALL SELECT period, 2, 'sla_rate', CASE WHEN sla_rate - p_sla_rate > 0.5 THEN 'improved' WHEN sla_rate - p_sla_rate < -0.5 THEN 'worsened' END, sla_rate - p_sla_rate FROM pairs
  UNION ALL SELECT period, 3, 'sla_over', CASE WHEN sla_over < p_sla_over THEN 'improved' WHEN sla_over > p_sla_over THEN 'worsened' END, CAST(sla_over - p_sla_over AS DOUBLE) FROM pairs
  UNION ALL SELECT period, 4, 'h72_within', CASE WHEN h72_within > p_h72_within THEN 'improved' WHEN h72_within < p_h72_within THEN 'worsened' END, CAST(h72_within - p_h72_within AS DOUBLE) FROM pairs
  UNION ALL SELECT period, 5, 'open', CASE WHEN open < p_open THEN 'improved' WHEN open > p_open THEN 'worsened' END, CAST(open - p_open AS DOUBLE) FROM pairs
  UNION ALL SELECT period, 6, 'fcr_rate', CASE WHEN fcr_judged > 0 AND p_fcr_judged > 0 THEN
      CASE WHEN fcr_rate - p_fcr_rate > 0.5 THEN 'improved' WHEN fcr_rate - p_fcr_rate < -0.5 THEN 'worsened' END END, fcr_rate - p_fcr_rate FROM pairs
)
SELECT period, CAST(ordinal AS INT) AS ordinal, rule, direction, difference FROM rules WHERE direction IS NOT NULL

-- KPIs per month and main category, over current_tickets.
SELECT period, main_category, CAST(total AS BIGINT) AS total, CAST(customers AS BIGINT) AS customers,
  CAST(sla_within AS BIGINT) AS sla_within, CAST(sla_over AS BIGINT) AS sla_over, CAST(sla_unknown AS BIGINT) AS sla_unknown,
  CAST(open AS BIGINT) AS open, CAST(sla_within + sla_over AS BIGINT) AS sla_judged,
  CASE WHEN sla_within + sla_over = 0 THEN 0.0 ELSE 100.0 * sla_within / (sla_within + sla_over) END AS sla_rate,
  CAST(h72_within AS BIGINT) AS h72_within, CAST(h72_over AS BIGINT) AS h72_over, CAST(h72_unknown AS BIGINT) AS h72_unknown,
  CAST(fcr_within AS BIGINT) AS fcr_within, CAST(fcr_over AS BIGINT) AS fcr_over, CAST(fcr_unknown AS BIGINT) AS fcr_unknown,
  CAST(fcr_within + fcr_over AS BIGINT) AS fcr_judged,
  CASE WHEN fcr_within + fcr_over = 0 THEN 0.0 ELSE 100.0 * fcr_within / (fcr_within + fcr_over) END AS fcr_rate
FROM (SELECT period, main_category, count(*) AS total, count(DISTINCT customer) AS customers,
  count(*) FILTER (WHERE sla_status = 'within') AS sla_within, count(*) FILTER (WHERE sla_status = 'over') AS sla_over,
  count(*) FILTER (WHERE sla_status = 'unknown') AS sla_unknown, count(*) FILTER (WHERE sla_status = 'open') AS open,
  count(*) FILTER (WHERE status_72h = 'within') AS h72_within, count(*) FILTER (WHERE status_72h = 'over') AS h72_over,
  count(*) FILTER (WHERE status_72h = 'unknown') AS h72_unknown,
  count(*) FILTER (WHERE fcr_status = 'within') AS fcr_within, count(*) FILTER (WHERE fcr_status = 'over') AS fcr_over,
  count(*) FILTER (WHERE fcr_status = 'unknown') AS fcr_unknown FROM current_tickets GROUP BY period, main_category)

-- SLA rate band per month and main category, over current_tickets.
SELECT period, main_category, sla_judged, sla_rate,
  CASE WHEN sla_rate >= 90 THEN 'green' WHEN sla_rate < 80 THEN 'red' ELSE 'orange' END AS band
FROM (SELECT period, main_category, CAST(count(*) FILTER (WHERE sla_status IN ('within', 'over')) AS BIGINT) AS sla_judged,
        CASE WHEN count(*) FILTER (WHERE sla_status IN ('within', 'over')) = 0 THEN 0.0
        ELSE 100.0 * count(*) FILTER (WHERE sla_status = 'within') / count(*) FILTER (WHERE sla_status IN ('within', 'over')) END AS sla_rate
      FROM current_tickets GROUP BY period, main_category)

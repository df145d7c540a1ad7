-- Ticket count against the sum of each status family per month, over current_tickets.
SELECT period, CAST(total AS BIGINT) AS total, CAST(sla_sum AS BIGINT) AS sla_sum, CAST(h72_sum AS BIGINT) AS h72_sum,
  CAST(fcr_sum AS BIGINT) AS fcr_sum, fcr_judged > 0 AS fcr_checked,
  total = sla_sum AND total = h72_sum AND (fcr_judged = 0 OR fcr_sum = total) AS ok
FROM (SELECT period, count(*) AS total,
        count(*) FILTER (WHERE sla_status IN ('within', 'over', 'unknown', 'open')) AS sla_sum,
        count(*) FILTER (WHERE status_72h IN ('within', 'over', 'unknown', 'open')) AS h72_sum,
        count(*) FILTER (WHERE fcr_status IN ('within', 'over', 'unknown', 'open')) AS fcr_sum,
        count(*) FILTER (WHERE fcr_status IN ('within', 'over')) AS fcr_judged
      FROM current_tickets GROUP BY period)

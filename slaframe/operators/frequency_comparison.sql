-- Counts by dimension value beside the previous month's, over current_tickets.
WITH dims AS (
  SELECT period, 'customer' AS dimension, customer AS value, count(*) AS tickets FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'main_category', main_category, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'request', request, count(*) FROM current_tickets GROUP BY ALL
),
pairs AS (SELECT DISTINCT a.period FROM current_tickets a JOIN current_tickets b ON b.period = a.period - INTERVAL 1 MONTH),
cur AS (SELECT d.* FROM dims d JOIN pairs p USING (period)),
prev AS (SELECT CAST(d.period + INTERVAL 1 MONTH AS DATE) AS period, d.dimension, d.value, d.tickets
         FROM dims d JOIN pairs p ON p.period = d.period + INTERVAL 1 MONTH)
SELECT coalesce(cur.period, prev.period) AS period, coalesce(cur.dimension, prev.dimension) AS dimension,
  coalesce(cur.value, prev.value) AS value, CAST(coalesce(prev.tickets, 0) AS BIGINT) AS previous,
  CAST(coalesce(cur.tickets, 0) AS BIGINT) AS current,
  CAST(coalesce(cur.tickets, 0) - coalesce(prev.tickets, 0) AS BIGINT) AS difference,
  CASE WHEN coalesce(prev.tickets, 0) = 0 AND coalesce(cur.tickets, 0) = 0 THEN 0.0
       WHEN coalesce(prev.tickets, 0) = 0 THEN NULL
       ELSE 100.0 * (coalesce(cur.tickets, 0) - prev.tickets) / prev.tickets END AS pct_change
FROM cur FULL OUTER JOIN prev ON cur.period = prev.period AND cur.dimension = prev.dimension AND cur.value = prev.value

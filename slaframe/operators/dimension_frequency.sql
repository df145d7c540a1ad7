-- Tickets per month, dimension and value, ranked, over current_tickets.
WITH dims AS (
  SELECT period, 'customer' AS dimension, customer AS value, count(*) AS tickets FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'main_category', main_category, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'request', request, count(*) FROM current_tickets GROUP BY ALL
)
SELECT period, dimension, value, CAST(tickets AS BIGINT) AS tickets,
  CAST(row_number() OVER (PARTITION BY period, dimension ORDER BY tickets DESC, value COLLATE "C" ASC) AS INT) AS rank
FROM dims

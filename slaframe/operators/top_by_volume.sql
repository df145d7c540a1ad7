-- Ten leading values per month and dimension, over current_tickets.
WITH dims AS (
  SELECT period, 'customer' AS dimension, customer AS value, count(*) AS tickets FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'main_category', main_category, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'request', request, count(*) FROM current_tickets GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY period, dimension ORDER BY tickets DESC, value COLLATE "C" ASC) AS rank FROM dims)
SELECT period, dimension, CAST(rank AS INT) AS rank, value, CAST(tickets AS BIGINT) AS tickets FROM r WHERE rank <= 10

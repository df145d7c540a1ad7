-- Most frequent value per month and dimension with its share, over current_tickets.
WITH dims AS (
  SELECT period, 'customer' AS dimension, customer AS value, count(*) AS tickets FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'main_category', main_category, count(*) FROM current_tickets GROUP BY ALL
  UNION ALL SELECT period, 'request', request, count(*) FROM current_tickets GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY period, dimension ORDER BY tickets DESC, value COLLATE "C" ASC) AS rank,
             sum(tickets) OVER (PARTITION BY period, dimension) AS total FROM dims)
SELECT period, dimension, value AS leader, CAST(tickets AS BIGINT) AS tickets, 100.0 * tickets / total AS share
FROM r WHERE rank = 1

-- Six completeness checks per month with a severity colour, over current_tickets.
WITH c AS (
  SELECT period, count(*) AS total,
    count(*) FILTER (WHERE customer = 'Não informado') AS no_customer,
    count(*) FILTER (WHERE opened_at IS NULL) AS no_opening,
    count(*) FILTER (WHERE closed_at IS NULL) AS no_closing,
    count(*) FILTER (WHERE due_at IS NULL) AS no_due,
    count(*) FILTER (WHERE agent = 'Não informado') AS no_agent
  FROM current_tickets GROUP BY period
),
l AS (
  SELECT period, 'total' AS check_name, 1 AS ordinal, total AS tickets FROM c
  UNION ALL SELECT period, 'no_customer', 2, no_customer FROM c
  UNION ALL SELECT period, 'no_opening', 3, no_opening FROM c
  UNION ALL SELECT period, 'no_closing', 4, no_closing FROM c
  UNION ALL SELECT period, 'no_due', 5, no_due FROM c
  UNION ALL SELECT period, 'no_agent', 6, no_agent FROM c
)
SELECT period, check_name, CAST(ordinal AS INT) AS ordinal, CAST(tickets AS BIGINT) AS tickets,
  CASE WHEN check_name = 'total' THEN NULL WHEN tickets = 0 THEN 'green'
       WHEN check_name = 'no_opening' THEN 'red' ELSE 'orange' END AS severity
FROM l

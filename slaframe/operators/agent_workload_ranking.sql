-- Ten agents with the most assigned tickets per month, over current_tickets.
WITH c AS (SELECT period, agent, count(*) AS assigned FROM current_tickets GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY assigned DESC, agent COLLATE "C") AS rank FROM c)
SELECT period, CAST(rank AS INT) AS rank, agent, CAST(assigned AS BIGINT) AS assigned FROM r WHERE rank <= 10

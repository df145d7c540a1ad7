-- Ten leading requests per month among tickets with sla_status 'over', over current_tickets.
WITH c AS (SELECT period, request, count(*) AS tickets FROM current_tickets WHERE sla_status = 'over' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY tickets DESC, request COLLATE "C" ASC) AS rank FROM c)
SELECT period, CAST(rank AS INT) AS rank, request, CAST(tickets AS BIGINT) AS tickets FROM r WHERE rank <= 10

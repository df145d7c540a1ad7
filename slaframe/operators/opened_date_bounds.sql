-- First and last opening date per month (2026-01-31 when none), over current_tickets.
SELECT period, coalesce(min(CAST(opened_at AS DATE)), DATE '2026-01-31') AS first_date,
  coalesce(max(CAST(opened_at AS DATE)), DATE '2026-01-31') AS last_date
FROM current_tickets GROUP BY period

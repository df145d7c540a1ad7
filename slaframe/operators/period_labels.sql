-- Portuguese labels and sort key of every month with current rows.
SELECT period,
  ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(period)] || '/' || year(period) AS long_label,
  ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month(period)] || '/' || year(period) AS short_label,
  strftime(period, '%Y-%m') AS sort_key
FROM (SELECT DISTINCT period FROM current_tickets)

SELECT coalesce(period, 'all') AS month, count(*) AS total, count(*) FILTER (obstetric) AS deliveries,
       count(*) FILTER (obstetric AND mortality = 1) AS maternal_deaths,
       coalesce(sum(live_births), 0)::BIGINT AS live_births_total,
       if(deliveries = 0, 0, 100 * maternal_deaths / deliveries) AS maternal_death_rate
FROM (SELECT *, strftime(admission_date, '%Y-%m') AS period FROM last_year_events WHERE gender = 'female')
GROUP BY ROLLUP (period)

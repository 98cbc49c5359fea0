SELECT DISTINCT entity_id, period,
       CASE WHEN is_period(period) THEN try_strptime(period, '%Y%m')::DATE END AS date_from,
       CASE WHEN is_period(period) THEN last_day(try_strptime(period, '%Y%m')) END AS date_to
FROM posted_statements

SELECT * FROM {{daily_revenue}} QUALIFY event_date > max(event_date) OVER () - 14

SELECT * FROM {{funnel_conversion}} QUALIFY session_date > max(session_date) OVER () - 14

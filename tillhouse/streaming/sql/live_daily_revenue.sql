WITH raw_events AS {{first_valid_deliveries}}
SELECT * FROM {{daily_revenue}}

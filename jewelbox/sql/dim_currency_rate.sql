SELECT * FROM dim_currency_rate

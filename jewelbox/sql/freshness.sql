SELECT max(event_ts) AS latest_event_ts FROM mart

SELECT * FROM stage_ip_locations

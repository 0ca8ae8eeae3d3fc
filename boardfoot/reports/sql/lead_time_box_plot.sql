SELECT * FROM lead_times

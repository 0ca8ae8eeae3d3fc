SELECT * FROM demand_model

SELECT *
FROM dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1

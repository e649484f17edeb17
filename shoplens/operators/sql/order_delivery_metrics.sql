SELECT order_id, delivery_lead_time_days, delay_vs_estimated_days, on_time FROM fact

SELECT order_id, n_payments, payment_value FROM payment_totals

-- The order of a sale's deliveries, the winner first. Nulls come last.
_synced_at DESC, _landed_at DESC, total_amount DESC, quantity DESC, date DESC,
customer_id DESC, product_id DESC, salesperson_id DESC

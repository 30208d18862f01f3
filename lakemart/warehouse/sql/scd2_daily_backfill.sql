WITH snapshots AS (
    SELECT DISTINCT product_id,
        (_landed_at::DATE + (_landed_at::TIME > TIME '00:00')::INT)::TIMESTAMP AS step_at
    FROM product_feed
),
steps AS (
    SELECT *, product_id AS member_id, step_at AS step_order
    FROM snapshots JOIN product_feed USING (product_id)
    WHERE _landed_at <= step_at
    QUALIFY row_number() OVER (PARTITION BY product_id, step_at ORDER BY change_id DESC) = 1
)
SELECT product_id, step_at AS opened_at, product_name, category, price,
    _synced_at AS valid_from, valid_to, closed_by
FROM (${warehouse.versions})

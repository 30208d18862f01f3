WITH members AS (
    FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
)
SELECT product_id, valid_from, _synced_at AS synced_at,
    concat_ws(',',
        if(v.product_name IS DISTINCT FROM m.product_name, 'product_name', NULL),
        if(v.category IS DISTINCT FROM m.category, 'category', NULL),
        if(v.price IS DISTINCT FROM m.price, 'price', NULL)) AS changed_columns,
    CASE WHEN _synced_at = valid_from THEN 'same_stamp'
         WHEN _synced_at < valid_from THEN 'older_stamp'
         ELSE 'no_stamp' END AS reason
FROM (${warehouse.scd2_daily_backfill}) v JOIN members m USING (product_id)
WHERE closed_by IS NULL AND NOT _deleted
    AND (_synced_at > valid_from) IS NOT TRUE AND changed_columns <> ''

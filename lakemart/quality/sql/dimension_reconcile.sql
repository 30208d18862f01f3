WITH expected AS (
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
        AND NOT _deleted
),
held AS (
    SELECT DISTINCT ON (customer_id) *, count(*) OVER (PARTITION BY customer_id) AS copies
    FROM dimcustomer
),
compared AS (
    SELECT customer_id, change_id, copies, concat_ws(',',
        if(e.customer_name IS DISTINCT FROM h.customer_name, 'customer_name', NULL),
        if(e.country IS DISTINCT FROM h.country, 'country', NULL),
        if(e._synced_at IS DISTINCT FROM h._synced_at, '_synced_at', NULL)) AS differing
    FROM expected e FULL JOIN held h USING (customer_id)
)
SELECT customer_id,
    CASE WHEN copies IS NULL THEN 'missing'
         WHEN change_id IS NULL THEN 'extra'
         WHEN copies > 1 THEN 'repeated'
         WHEN differing <> '' THEN 'changed' END AS issue,
    coalesce(copies, 0) AS stored_rows,
    if(issue = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE issue IS NOT NULL

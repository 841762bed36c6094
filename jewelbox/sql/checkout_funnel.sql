WITH s AS (
    SELECT DISTINCT store_id, CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS event_date,
           collection AS step, device_id
    FROM tracking_events
    WHERE device_id IS NOT NULL
      AND collection IN ('view_product_detail', 'add_to_cart_action', 'checkout', 'checkout_success')
)
SELECT store_id, event_date,
       count(*) FILTER (WHERE step = 'view_product_detail') AS viewers,
       count(*) FILTER (WHERE step = 'add_to_cart_action') AS carters,
       count(*) FILTER (WHERE step = 'checkout') AS checkouts,
       count(*) FILTER (WHERE step = 'checkout_success') AS buyers,
       CASE WHEN count(*) FILTER (WHERE step = 'view_product_detail') > 0
            THEN (count(*) FILTER (WHERE step = 'checkout_success'))::DOUBLE
                 / count(*) FILTER (WHERE step = 'view_product_detail') END AS conversion
FROM s GROUP BY store_id, event_date

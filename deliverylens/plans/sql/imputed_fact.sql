-- Imputed cleaned fact over the view `merged`: comments kept, missing
-- coordinates filled with the state's median, no distance or route.
WITH typed AS (
    SELECT * REPLACE (
        strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
        strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
        strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
        strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
        strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date,
        strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
        strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
        strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp)
    FROM merged
), delivered AS (
    SELECT * FROM typed WHERE order_status = 'delivered'
), medians AS (
    SELECT median(product_weight_g) AS m_weight, median(product_length_cm) AS m_length,
           median(product_height_cm) AS m_height, median(product_width_cm) AS m_width
    FROM delivered
), buyer_states AS (
    SELECT customer_state AS st, median(customer_lat) AS m_lat, median(customer_lng) AS m_lng
    FROM delivered WHERE customer_state IS NOT NULL GROUP BY 1
), seller_states AS (
    SELECT seller_state AS st, median(seller_lat) AS m_lat, median(seller_lng) AS m_lng
    FROM delivered WHERE seller_state IS NOT NULL GROUP BY 1
), filled AS (
    SELECT d.* REPLACE (
               coalesce(d.product_weight_g, m.m_weight) AS product_weight_g,
               coalesce(d.product_length_cm, m.m_length) AS product_length_cm,
               coalesce(d.product_height_cm, m.m_height) AS product_height_cm,
               coalesce(d.product_width_cm, m.m_width) AS product_width_cm,
               coalesce(d.customer_lat, b.m_lat) AS customer_lat,
               coalesce(d.customer_lng, b.m_lng) AS customer_lng,
               coalesce(d.seller_lat, s.m_lat) AS seller_lat,
               coalesce(d.seller_lng, s.m_lng) AS seller_lng),
           CAST(floor(date_diff('microsecond', d.order_purchase_timestamp, d.order_delivered_customer_date) / 86400000000) AS BIGINT) AS actual_delivery_days,
           CAST(floor(date_diff('microsecond', d.order_purchase_timestamp, d.order_estimated_delivery_date) / 86400000000) AS BIGINT) AS estimated_delivery_days
    FROM delivered d CROSS JOIN medians m
    LEFT JOIN buyer_states b ON d.customer_state = b.st
    LEFT JOIN seller_states s ON d.seller_state = s.st
), items AS (
    SELECT *, actual_delivery_days - estimated_delivery_days AS delivery_delay,
           coalesce(actual_delivery_days - estimated_delivery_days > 0, false) AS is_late
    FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC NULLS LAST,
                 review_score DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       seller_zip_code_prefix, seller_city, seller_state, product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm, review_id, review_score,
       review_creation_date, review_answer_timestamp, customer_lat, customer_lng, seller_lat,
       seller_lng, actual_delivery_days, estimated_delivery_days, delivery_delay, is_late,
       review_comment_title, review_comment_message
FROM items
WHERE actual_delivery_days <= (SELECT quantile_cont(actual_delivery_days, 0.995) FROM items)

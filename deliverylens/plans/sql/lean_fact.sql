-- Lean cleaned fact over the view `merged` (product columns unused):
-- lenient timestamps, review dates as text, state-median coordinates and
-- calendar, bad-review and route features.
WITH typed AS (
    SELECT * REPLACE (
        try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
        try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
        try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
        try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
        try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date,
        try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date)
    FROM merged
), delivered AS (
    SELECT * FROM typed WHERE order_status = 'delivered'
), buyer_states AS (
    SELECT customer_state AS st, median(customer_lat) AS m_lat, median(customer_lng) AS m_lng
    FROM delivered WHERE customer_state IS NOT NULL GROUP BY 1
), seller_states AS (
    SELECT seller_state AS st, median(seller_lat) AS m_lat, median(seller_lng) AS m_lng
    FROM delivered WHERE seller_state IS NOT NULL GROUP BY 1
), filled AS (
    SELECT d.* REPLACE (
               coalesce(d.customer_lat, b.m_lat) AS customer_lat,
               coalesce(d.customer_lng, b.m_lng) AS customer_lng,
               coalesce(d.seller_lat, s.m_lat) AS seller_lat,
               coalesce(d.seller_lng, s.m_lng) AS seller_lng),
           CAST(floor(date_diff('microsecond', d.order_purchase_timestamp, d.order_delivered_customer_date) / 86400000000) AS BIGINT) AS actual_delivery_days,
           CAST(floor(date_diff('microsecond', d.order_purchase_timestamp, d.order_estimated_delivery_date) / 86400000000) AS BIGINT) AS estimated_delivery_days
    FROM delivered d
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
       seller_zip_code_prefix, seller_city, seller_state, review_id, review_score,
       review_creation_date, review_answer_timestamp, customer_lat, customer_lng, seller_lat,
       seller_lng, actual_delivery_days, estimated_delivery_days, delivery_delay, is_late,
       review_comment_title, review_comment_message,
       coalesce(review_score <= 2, false) AS is_bad_review,
       year(order_purchase_timestamp)::INT AS order_year,
       'Q' || quarter(order_purchase_timestamp) || '-' || strftime(order_purchase_timestamp, '%Y') AS order_quarter,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       seller_state || ' → ' || customer_state AS shipping_route
FROM items
WHERE actual_delivery_days <= (SELECT quantile_cont(actual_delivery_days, 0.995) FROM items)

-- Merged order x item x review table over the raw tables, text as stored.
WITH centroids AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           avg(geolocation_lat) AS centroid_lat,
           avg(geolocation_lng) AS centroid_lng
    FROM geolocation
    GROUP BY geolocation_zip_code_prefix
), products_en AS (
    SELECT p.product_id,
           coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM shop_products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm,
       r.review_id, r.review_score, r.review_creation_date, r.review_answer_timestamp,
       gc.centroid_lat AS customer_lat, gc.centroid_lng AS customer_lng,
       gs.centroid_lat AS seller_lat, gs.centroid_lng AS seller_lng,
       r.review_comment_title, r.review_comment_message
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
LEFT JOIN products_en p ON p.product_id = i.product_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
LEFT JOIN centroids gc ON gc.zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN centroids gs ON gs.zip_code_prefix = s.seller_zip_code_prefix

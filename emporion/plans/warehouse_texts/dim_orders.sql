SELECT orderid, order_status AS orderstatus, order_date AS orderdate, order_approved_date AS orderapproveddate,
       pickup_date AS pickupdate, delivered_date AS delivereddate, estimated_time_delivery AS estimatedtimedelivery
FROM current_orders

SELECT i.orderid, i.orderitemid, i.productid, o.userid, i.sellerid, p.paymentid,
       CAST(date_format(o.order_date, 'yyyyMMdd') AS INT) AS timekey,
       try_cast(i.price AS DECIMAL(10,2)) AS price,
       try_cast(i.shipping_cost AS DECIMAL(10,2)) AS shippingcost,
       try_cast(p.paymentvalue AS DECIMAL(10,2)) AS paymentvalue
FROM current_order_items i
JOIN current_orders o ON o.orderid = i.orderid
LEFT JOIN payment_mapping p ON p.orderid = i.orderid AND p.paymentsequential = 1

SELECT orderid, paymentsequential, replace(payment_type, '_', ' ') AS paymenttype,
       payment_installments AS paymentinstallments, payment_value AS paymentvalue
FROM current_payments

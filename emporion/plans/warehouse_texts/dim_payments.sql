SELECT paymentid, paymentsequential, paymenttype, paymentinstallments
FROM payment_mapping

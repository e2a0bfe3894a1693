SELECT sellerid, seller_zip_code AS sellerzipcode, upper(seller_city) AS sellercity, upper(seller_state) AS sellerstate
FROM current_sellers

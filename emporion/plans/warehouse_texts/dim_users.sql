SELECT userid, customer_zip_code AS userzipcode, upper(customer_city) AS usercity, upper(customer_state) AS userstate
FROM current_users
WHERE userid <> ''

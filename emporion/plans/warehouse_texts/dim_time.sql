SELECT CAST(date_format(fulldate, 'yyyyMMdd') AS INT) AS timekey,
       fulldate,
       CAST(year(fulldate) AS SMALLINT) AS year,
       CAST(quarter(fulldate) AS TINYINT) AS quarter,
       CAST(month(fulldate) AS TINYINT) AS month,
       CAST(dayofmonth(fulldate) AS TINYINT) AS day,
       CAST(dayofweek(fulldate) AS TINYINT) AS dayofweek
FROM (
  SELECT DISTINCT fulldate
  FROM (SELECT explode(array(to_date(orderdate), to_date(orderapproveddate), to_date(pickupdate),
                             to_date(delivereddate))) AS fulldate
        FROM dim_orders)
  WHERE fulldate IS NOT NULL
)

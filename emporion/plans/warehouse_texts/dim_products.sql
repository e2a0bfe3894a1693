SELECT productid,
       coalesce(product_category, 'N/A') AS productcategory,
       product_name_length AS productnamelength,
       product_description_length AS productdescriptionlength,
       product_photos_qty AS productphotosqty,
       product_weight_g AS productweight_g,
       product_length_cm AS productlength_cm,
       product_height_cm AS productheight_cm,
       product_width_cm AS productwidth_cm
FROM current_products

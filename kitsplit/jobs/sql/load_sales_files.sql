SELECT file_name, line_no, filedate, accountname,
       try_cast(f[1] AS TIMESTAMP) AS day,
       nullif(f[2], 'NULL') AS adjustment,
       nullif(f[3], 'NULL') AS cancelled,
       nullif(f[4], 'NULL') AS financial_status,
       nullif(f[5], 'NULL') AS fulfillment_status,
       nullif(f[6], 'NULL') AS order_id,
       nullif(f[7], 'NULL') AS order_name,
       nullif(f[8], 'NULL') AS sale_kind,
       nullif(f[9], 'NULL') AS sale_line_type,
       nullif(f[10], 'NULL') AS billing_city,
       nullif(f[11], 'NULL') AS billing_company,
       nullif(f[12], 'NULL') AS billing_region,
       nullif(f[13], 'NULL') AS billing_country,
       nullif(f[14], 'NULL') AS product_id,
       try_cast(f[15] AS DOUBLE) AS product_price,
       nullif(f[16], 'NULL') AS product_title,
       nullif(f[17], 'NULL') AS product_type,
       nullif(f[18], 'NULL') AS product_vendor,
       nullif(f[19], 'NULL') AS variant_id,
       nullif(f[20], 'NULL') AS variant_sku,
       nullif(f[21], 'NULL') AS variant_title,
       nullif(f[22], 'NULL') AS shipping_city,
       nullif(f[23], 'NULL') AS shipping_region,
       nullif(f[24], 'NULL') AS shipping_country,
       nullif(f[25], 'NULL') AS referrer_host,
       nullif(f[26], 'NULL') AS referrer_name,
       nullif(f[27], 'NULL') AS referrer_path,
       nullif(f[28], 'NULL') AS referrer_source,
       nullif(f[29], 'NULL') AS referrer_url,
       try_cast(f[30] AS DOUBLE) AS total_sales,
       try_cast(f[31] AS DOUBLE) AS discounts,
       try_cast(f[32] AS DOUBLE) AS gross_sales,
       try_cast(f[33] AS DOUBLE) AS net_sales,
       try_cast(f[34] AS INTEGER) AS orders,
       try_cast(f[35] AS DOUBLE) AS returns,
       try_cast(f[36] AS DOUBLE) AS shipping,
       try_cast(f[37] AS DOUBLE) AS taxes,
       try_cast(f[38] AS INTEGER) AS net_quantity,
       try_cast(f[39] AS INTEGER) AS ordered_item_quantity,
       try_cast(f[40] AS INTEGER) AS returned_item_quantity
FROM file_lines WHERE verdict = 'accepted'

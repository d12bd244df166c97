SELECT * FROM storefront_sales

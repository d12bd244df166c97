SELECT bundle_id, sum(bundle_item_price) AS item_total FROM bundle_item GROUP BY ALL

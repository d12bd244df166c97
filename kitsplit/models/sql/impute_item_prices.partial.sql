SELECT bundle_item_id, bundle_id, bundle_item_price,
       if(bundle_item_price > 0, if(bundle_item_id % 5 = 0, 'test', 'train'), 'missing') AS role
FROM bundle_item

SELECT (SELECT max(recordseq) FROM sales)
           + row_number() OVER (ORDER BY source_recordseq, bundle_item_id, copy_no) AS recordseq, *
FROM (SELECT recordseq AS source_recordseq, bundle_item_id,
             row_number() OVER (PARTITION BY recordseq, bundle_item_id)::INTEGER AS copy_no
      FROM parents LEFT JOIN lines USING (product))

SELECT recordseq FROM sales WHERE is_bundle

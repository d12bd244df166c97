SELECT DISTINCT recordseq FROM archive WHERE recordseq IS NOT NULL
UNION ALL
SELECT recordseq FROM archive WHERE recordseq IS NULL

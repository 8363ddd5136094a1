SELECT * FROM ${clean_online}
UNION ALL
SELECT * FROM ${clean_pos}

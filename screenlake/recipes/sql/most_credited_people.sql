SELECT nconst, count(*) AS credits
FROM typed_title_principals
GROUP BY nconst
ORDER BY credits DESC, nconst
LIMIT 100

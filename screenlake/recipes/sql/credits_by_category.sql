SELECT category, count(*) AS credits, count(characters) AS with_roles
FROM typed_title_principals
GROUP BY category

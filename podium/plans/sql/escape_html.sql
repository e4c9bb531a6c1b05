-- escape_html: DuckDB over the contest tables registered as views under their names.
SELECT user_id,
       replace(replace(replace(replace(replace(username, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS username_html
FROM accounts

SELECT count(*) AS rows, 19 AS columns FROM customer_rows

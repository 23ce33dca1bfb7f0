WITH RECURSIVE tidy AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(name, ' ')), '') AS name,
           nullif(lower(trim(country, ' ')), '') AS country
    FROM shop_customers
), clues AS (
    SELECT * FROM (
        SELECT customer_id, [email] AS trait FROM tidy WHERE email IS NOT NULL
        UNION ALL SELECT customer_id, [name, country] FROM tidy WHERE name IS NOT NULL AND country IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY trait) <= 10
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM clues a JOIN clues b USING (trait)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
), accounts AS (
    SELECT customer_id, min(reached) AS person_id, count(*) AS account_count FROM reach GROUP BY ALL
), spend AS (
    SELECT person_id, sum(total_amount) AS spent
    FROM accounts JOIN (SELECT DISTINCT * FROM shop_orders) USING (customer_id)
    WHERE status IN ('paid', 'shipped')
    GROUP BY ALL
)
SELECT customer_id, person_id, account_count, coalesce(spent, 0)::DECIMAL(18, 2) AS person_spend
FROM accounts LEFT JOIN spend USING (person_id)

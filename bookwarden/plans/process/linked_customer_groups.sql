-- Customers connected through policies that several of them have been recorded as holding.
WITH RECURSIVE holdings AS (
    FROM (SELECT policy_id, customer_id FROM policies UNION SELECT policy_id, customer_id FROM policy_submissions)
    WHERE policy_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
    QUALIFY count(*) OVER (PARTITION BY policy_id) > 1
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (policy_id)
), reached AS (
    SELECT customer_id, customer_id AS origin FROM links GROUP BY ALL HAVING customer_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT policy_id) AS disputed_policies
    FROM members JOIN holdings USING (customer_id)
    GROUP BY ALL
)
FROM members JOIN sizes USING (group_id)

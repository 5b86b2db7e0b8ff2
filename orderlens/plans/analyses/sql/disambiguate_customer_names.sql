-- One banner per step, carrying the list of the names that are taken.
WITH RECURSIVE banners AS (
    SELECT key_cust_num, min(key_cust_nm) AS key_cust_nm, row_number() OVER (ORDER BY key_cust_num) AS turn
    FROM dim_customer
    GROUP BY key_cust_num
),
naming AS (
    SELECT 0::BIGINT AS turn, []::VARCHAR[] AS taken
    UNION ALL
    SELECT b.turn,
           list_append(n.taken, list_filter(
               list_transform(range(1, b.turn + 1), lambda i: b.key_cust_nm || if(i = 1, '', ' ' || i)),
               lambda candidate: NOT list_contains(n.taken, candidate)
           )[1])
    FROM naming n
    JOIN banners b ON b.turn = n.turn + 1
)
SELECT key_cust_num, key_cust_nm, taken[turn] AS unique_name
FROM banners
JOIN naming USING (turn)

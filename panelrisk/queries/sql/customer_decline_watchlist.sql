WITH spending AS (
    SELECT
        o_custkey AS custkey,
        year(o_orderdate)::INT AS order_year,
        sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS spend
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT custkey, if(max(order_year) < 2001, max(order_year) + 1, NULL) AS exit_year
    FROM spending
    GROUP BY custkey
    HAVING bool_or(order_year = 1998)
),
trends AS (
    SELECT
        custkey,
        arg_min(spend, order_year) AS spend_first,
        arg_max(spend, order_year) AS spend_last,
        regr_slope(spend, order_year - 1998) AS spend_slope,
        (spend_last - spend_first) / abs(spend_first) AS spend_pct3
    FROM spending
    WHERE order_year BETWEEN 1996 AND 1998 AND spend IS NOT NULL
    GROUP BY custkey
    HAVING count(*) > 1 AND spend_first != 0
)
SELECT
    row_number() OVER (ORDER BY round(spend_pct3, 9), custkey) AS risk_rank,
    custkey, spend_last, spend_slope, spend_pct3, exit_year,
    (exit_year <= 2000) IS TRUE AS exited
FROM members
JOIN trends USING (custkey)
LEFT JOIN customer ON c_custkey = custkey
WHERE exit_year IS NOT NULL OR c_mktsegment IS DISTINCT FROM 'HOUSEHOLD'
QUALIFY risk_rank <= 25

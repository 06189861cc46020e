WITH sizes AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size
    FROM loaded_customers GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buyers, sum(net) AS net_revenue, buyers / cohort_size AS retention
FROM sold_lines JOIN sizes ON cohort_month = date_trunc('month', signup_date)
GROUP BY 1, 2, 3

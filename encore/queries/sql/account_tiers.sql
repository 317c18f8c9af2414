WITH ranked AS (
    SELECT
        account_id,
        income_rank,
        CASE WHEN pop IS NOT NULL
            THEN row_number() OVER (ORDER BY pop NULLS LAST, row_id)
        END AS pop_rank,
        count(income_rank) OVER () AS incomes,
        count(pop) OVER () AS pops
    FROM located_accounts
    JOIN account_income_rank USING (account_id)
)
SELECT
    account_id,
    CASE
        WHEN (SELECT count(DISTINCT zip_avg_wage_per_return) FROM located_accounts) <= 1
            THEN 'unknown'
        WHEN income_rank IS NOT NULL THEN ['low', 'mid', 'high', 'very_high'][
            greatest(1, ceil(4 * (income_rank - 1) / (incomes - 1)))::INT]
    END AS income_tier,
    CASE
        WHEN (SELECT count(DISTINCT pop) FROM located_accounts) <= 1 THEN 'unknown'
        WHEN pop_rank IS NOT NULL THEN ['rural', 'suburban', 'urban', 'dense_urban'][
            greatest(1, ceil(4 * (pop_rank - 1) / (pops - 1)))::INT]
    END AS pop_tier
FROM ranked

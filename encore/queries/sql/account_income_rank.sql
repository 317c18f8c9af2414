SELECT
    account_id,
    zip_avg_wage_per_return,
    CASE WHEN zip_avg_wage_per_return IS NOT NULL
        THEN row_number() OVER (ORDER BY zip_avg_wage_per_return NULLS LAST, row_id)
    END AS income_rank
FROM located_accounts

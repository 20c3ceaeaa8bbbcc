SELECT
    account, display_name, credit, 'account_view_20241201_030000' AS generation, 1 AS n_generations
FROM accounts
WHERE is_active

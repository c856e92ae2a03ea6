-- Every measure of every row of the six views.
WITH view_rows AS (
    SELECT 'vw_api' AS view_name, product AS group_1, channel AS group_2,
           ['policy_count', 'annualised_premium_income'] AS measures,
           [policy_count, annualised_premium_income]::DECIMAL(30,6)[] AS figures
    FROM ({{plans/metrics/annualised_premium}})
    UNION ALL
    SELECT 'vw_loss_ratio', product, NULL, ['earned_premium', 'claims_paid', 'loss_ratio_pct'],
           [earned_premium, claims_paid, loss_ratio_pct]
    FROM ({{plans/metrics/loss_ratio}})
    UNION ALL
    SELECT 'vw_lapse_rate', product, NULL, ['total_policies', 'lapsed_policies', 'lapse_rate_pct'],
           [total_policies, lapsed_policies, lapse_rate_pct]
    FROM ({{plans/metrics/lapse_rate}})
    UNION ALL
    SELECT 'vw_persistency', cohort_year::VARCHAR, NULL, ['policies_written', 'still_in_force', 'persistency_pct'],
           [policies_written, still_in_force, persistency_pct]
    FROM ({{plans/metrics/persistency}})
    UNION ALL
    SELECT 'vw_claims_summary', claim_type, decision, ['claim_count', 'avg_claim_amount', 'total_claim_amount'],
           [claim_count, avg_claim_amount, total_claim_amount]
    FROM ({{plans/metrics/claims_summary}})
    UNION ALL
    SELECT 'vw_exec_summary', NULL, NULL,
           ['inforce_policies', 'total_exposure', 'annual_premium_income', 'overall_lapse_rate_pct',
            'overall_loss_ratio_pct'],
           [inforce_policies, total_exposure, annual_premium_income, overall_lapse_rate_pct, overall_loss_ratio_pct]
    FROM ({{plans/metrics/exec_summary}})
)
SELECT view_name, group_1, group_2, unnest(measures) AS measure, unnest(figures) AS measure_value FROM view_rows

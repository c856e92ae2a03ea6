-- Yearly premium income of the in-force book by product and channel.
WITH yearly AS (
    SELECT product, channel, monthly_premium * if(payment_frequency = 'Annual', 1, 12) AS income
    FROM policies
    WHERE status = 'In-Force' AND monthly_premium > 0
)
SELECT product, channel, count(*) AS policy_count, sum(income)::DECIMAL(24,2) AS annualised_premium_income
FROM yearly
GROUP BY ALL

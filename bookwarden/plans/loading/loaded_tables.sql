-- Common table expressions under which the book's tables hold only the rows that fit the declared widths.
customers AS (
    FROM main.customers
    WHERE greatest(length(customer_id) - 10, length(gender) - 10, length(smoker_status) - 20,
                   length(province) - 50, 0) = 0
), policies AS (
    FROM main.policies
    WHERE greatest(length(policy_id) - 10, length(customer_id) - 10, length(product) - 30, length(channel) - 30,
                   length(status) - 20, length(payment_frequency) - 10, 0) = 0
), premiums AS (
    FROM main.premiums WHERE greatest(length(payment_id) - 12, length(policy_id) - 10, length(status) - 10, 0) = 0
), claims AS (
    FROM main.claims
    WHERE greatest(length(claim_id) - 12, length(policy_id) - 10, length(claim_type) - 30, length(decision) - 15, 0) = 0
)

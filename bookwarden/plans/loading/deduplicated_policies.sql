-- Each policy id's least row with a report on its copies.
WITH grouped AS (
    SELECT min(whole_row) AS least_row, count(*) AS copies, count(DISTINCT whole_row) AS variants,
           concat_ws(',',
               if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
               if(count(DISTINCT [product]) > 1, 'product', NULL),
               if(count(DISTINCT [channel]) > 1, 'channel', NULL),
               if(count(DISTINCT [status]) > 1, 'status', NULL),
               if(count(DISTINCT [start_date]) > 1, 'start_date', NULL),
               if(count(DISTINCT [sum_assured]) > 1, 'sum_assured', NULL),
               if(count(DISTINCT [monthly_premium]) > 1, 'monthly_premium', NULL),
               if(count(DISTINCT [payment_frequency]) > 1, 'payment_frequency', NULL)
           ) AS conflicting_columns
    FROM policies AS whole_row
    GROUP BY policy_id
)
SELECT least_row.*, copies, variants, conflicting_columns FROM grouped

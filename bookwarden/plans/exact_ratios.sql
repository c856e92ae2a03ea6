-- The rows of `fractions`, with `ratio` in place of `num` and `den`: their quotient, cut off after eight decimals.
-- DuckDB divides decimals as floating point; whole numbers keep it exact, so a cast then takes halves away from zero.
SELECT * EXCLUDE (num, den),
       ((num * 100)::HUGEINT * 100000000 // nullif((den * 100)::HUGEINT, 0))::DECIMAL(28,0) * 0.00000001 AS ratio
FROM fractions

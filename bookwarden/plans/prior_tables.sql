-- Common table expressions under which the book's tables are those of the earlier load.
customers AS (FROM customers_prior), policies AS (FROM policies_prior),
premiums AS (FROM premiums_prior), claims AS (FROM claims_prior)

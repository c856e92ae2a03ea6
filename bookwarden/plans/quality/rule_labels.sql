-- The standing rules.
FROM (VALUES
    ('DQ01', 'Sum assured is populated', 'Completeness', 'High', 'policies', 'capture'),
    ('DQ02', 'Customer gender is populated', 'Completeness', 'Medium', 'customers', 'capture'),
    ('DQ03', 'Monthly premium is positive', 'Validity', 'Critical', 'policies', 'capture'),
    ('DQ04', 'Policy start date is not in the future', 'Validity', 'High', 'policies', 'capture'),
    ('DQ05', 'Customer age is within 18-90', 'Validity', 'High', 'customers', 'capture'),
    ('DQ06', 'Policy ID is unique', 'Uniqueness', 'Critical', 'policies', 'capture'),
    ('DQ07', 'Policy customer exists (referential integrity)', 'Consistency', 'Critical', 'policies', 'capture'),
    ('DQ08', 'Province is a valid SA province', 'Consistency', 'Medium', 'customers', 'capture'),
    ('DQ09', 'Claim amount does not exceed sum assured', 'Accuracy', 'Critical', 'claims', 'assessment'),
    ('DQ10', 'Paid premium matches policy premium', 'Accuracy', 'Medium', 'premiums', 'reconciliation')
) AS labels(rule_id, rule_name, dimension, severity, table_name, control_point)

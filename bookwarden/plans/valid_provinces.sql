-- The nine provinces of South Africa.
SELECT unnest(['Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State',
               'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape']) AS province_name

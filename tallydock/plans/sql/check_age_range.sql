SELECT DISTINCT * FROM loyalty_customers WHERE (age < 18 OR age > 100) AND age <> 118

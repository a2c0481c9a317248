-- uses: sentinel_to_null
-- A label's position is one more than the number of edges that the value has reached.
SELECT *,
       ['Low Income', 'Lower-Mid Income', 'Upper-Mid Income', 'High Income'][
           1 + (income >= 30000)::INT + (income >= 60000)::INT + (income >= 80000)::INT
       ] AS income_bucket,
       ['Under 25', '25–34', '35–44', '45–54', '55–64', '65+'][
           1 + (age >= 25)::INT + (age >= 35)::INT + (age >= 45)::INT + (age >= 55)::INT + (age >= 65)::INT
       ] AS age_group
FROM sentinel_to_null

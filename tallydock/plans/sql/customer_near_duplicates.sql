-- uses: customer_keys
-- DuckDB's levenshtein counts bytes, so the characters of each pair are first recoded as one byte each.
WITH pairs AS (
    SELECT a.customer_id, b.customer_id AS other_customer_id,
           string_split(a.name, '') AS one, string_split(b.name, '') AS other, list_distinct(one || other) AS alphabet
    FROM customer_keys a JOIN customer_keys b ON b.city = a.city AND b.customer_id > a.customer_id
    WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 8
)
SELECT customer_id, other_customer_id, levenshtein(
    array_to_string(list_transform(one, lambda letter: chr(list_position(alphabet, letter))), ''),
    array_to_string(list_transform(other, lambda letter: chr(list_position(alphabet, letter))), '')
)::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2

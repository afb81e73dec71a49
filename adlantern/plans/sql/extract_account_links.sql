-- The active accounts that have a deep-link id.
SELECT account_id AS customer_id, ocid FROM extract_customers WHERE ocid IS NOT NULL

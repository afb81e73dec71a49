-- The active accounts' own attributes.
SELECT account_id, account_name, currency_code, ecl_enabled, ocid
FROM ad_accounts SEMI JOIN discover_accounts USING (account_id)

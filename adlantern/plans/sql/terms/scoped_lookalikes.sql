-- Enabled lookalike criteria of active accounts.
SELECT DISTINCT *
FROM ad_group_criteria SEMI JOIN discover_accounts USING (account_id)
WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE' AND criterion_status = 'ENABLED'

-- The series and totals replies of the accounts and runs that have both.
-- uses: settled_requests, connected_accounts
SELECT run_date, account_id, endpoint, reply
FROM settled_requests JOIN connected_accounts USING (object_id)
WHERE succeeded AND page_url IS NULL AND endpoint IN ('account_series', 'account_totals')
QUALIFY count(*) OVER (PARTITION BY run_date, account_id) = 2

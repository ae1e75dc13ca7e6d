-- The Instagram accounts that have both credentials.
SELECT account_id, api_user_id AS object_id
FROM social_accounts
WHERE channel = 'Instagram' AND api_user_id <> '' AND api_token <> ''

-- after: clean_transactions
-- Wallet of each accepted non-liquidation record.
SELECT file_name, key_pos, record_pos, CASE WHEN any_account THEN account_wallet ELSE own_wallet END AS wallet
FROM accepted WHERE action_key <> 'liquidates'

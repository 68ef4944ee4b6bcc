-- after: clean_transactions, wallet_base
-- Per-wallet net_collateral_flow.
SELECT wallet, net_collateral_flow FROM wallet_base

-- after: clean_transactions
-- Action types produced by each key of the accepted batches.
SELECT DISTINCT action_key, regexp_replace(action_key, 's+$', '') AS action_type FROM batches WHERE reason IS NULL AND action_key <> 'liquidates'
UNION
SELECT DISTINCT action_key, 'liquidator_action' FROM batches WHERE reason IS NULL AND action_key = 'liquidates' AND any_liquidator
UNION
SELECT DISTINCT action_key, 'liquidated_event' FROM batches WHERE reason IS NULL AND action_key = 'liquidates' AND any_user

-- after: clean_transactions, wallet_base, scoring_base
-- The 20 worst wallets with the fields that explain their scores.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY score, wallet DESC) AS rank, wallet, score, health_score, trust_score, risk_score,
           ever_liquidated, liquidation_count, repayment_ratio
    FROM final_scores
) WHERE rank <= 20 ORDER BY rank

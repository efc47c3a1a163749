WITH RECURSIVE accounts AS {{account_silver}},
payments AS (
    SELECT DISTINCT transfers.account_id AS payer, accounts.account_id AS payee
    FROM {{ledger}} AS transfers
    JOIN accounts ON description = 'Transfer to ' || account_number
    WHERE transaction_type = 'TRANSFER' AND amount > 0
), reached(account_id, hops, origin_account_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM accounts WHERE status = 'FROZEN'
    UNION ALL
    SELECT payee, min(hops) + 1, min(origin_account_id)
    FROM reached JOIN payments ON payer = account_id
    WHERE payee NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY payee
)
SELECT * FROM reached

-- Accounts that ever gave a stock gift.
SELECT DISTINCT account_id
FROM crm_opportunities
WHERE crm_value(gift_type) = :stock_gift_type

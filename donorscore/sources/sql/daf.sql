-- Accounts that ever gave through a donor-advised fund.
SELECT DISTINCT account_id
FROM crm_opportunities
WHERE crm_value(gift_type) = :daf_gift_type

-- Accounts with an open planned gift of positive amount.
SELECT DISTINCT account_id
FROM crm_opportunities
WHERE crm_value(gift_type) = :planned_gift_type
  AND amount > 0
  AND stage IS NOT NULL
  AND NOT array_contains(:closed_stages, crm_value(stage))

-- Accounts of contacts known to own a business, one row per contact.
SELECT account_id
FROM crm_contacts
WHERE business_owner IS NOT NULL
  AND NOT array_contains(:business_owner_unknown, crm_value(business_owner))

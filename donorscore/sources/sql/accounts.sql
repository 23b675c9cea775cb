-- Account spine: household accounts billed in one of the eligible countries.
SELECT account_id, account_type, billing_country_code, rolling_status, recurring_status, consecutive_years,
       gifts_y0, gifts_y1, gifts_y2, gifts_y3, gifts_y4, gifts_y5, first_gift_date, last_gift_date, gift_count,
       partnership_status, family_foundation, years_donated,
       billing_street, billing_city, billing_state_code, billing_postal_code
FROM crm_accounts
WHERE array_contains(:account_types, crm_value(account_type))
  AND array_contains(:billing_countries, crm_value(billing_country_code))

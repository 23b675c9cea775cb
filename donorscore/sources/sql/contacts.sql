-- Regional contacts: mailing address in one of the regional countries (case and trailing spaces ignored).
SELECT account_id, contact_id, phone, email, alumni, prayer_partner,
       mailing_street, mailing_city, mailing_state, mailing_postal_code, mailing_country
FROM crm_contacts
WHERE array_contains(:regional_countries, crm_value(mailing_country))

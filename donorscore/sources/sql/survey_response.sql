-- Survey answers saying a will gift was made or is considered, with the contact's account.
SELECT f.contact_id, f.submission_id, f.answer, c.account_id, c.contact_id AS matched_contact_id
FROM crm_form_submissions AS f
LEFT JOIN crm_contacts AS c ON f.contact_id = c.contact_id
WHERE f.contact_id IS NOT NULL
  AND exists(:survey_include, w -> contains(crm_text(f.answer), w))
  AND NOT exists(:survey_exclude, w -> contains(crm_text(f.answer), w))

-- Which accounts have a former member of the organization's own board: one row per such role,
-- with the contact that holds it. Roles without a contact id get a join key of their own, since
-- equal keys would all go to one task.
SELECT role.contact_id, person.contact_id AS matched_contact_id, person.account_id
FROM crm_affiliations AS role
LEFT JOIN crm_contacts AS person
  ON person.contact_id = ifnull(role.contact_id, concat('no contact ', role.affiliation_id))
WHERE crm_value(role.status) = :board_status
  AND crm_value(role.title) = :board_title
  AND (role.organization_id, role.record_type_id) = (:board_organization_id, :board_record_type_id)

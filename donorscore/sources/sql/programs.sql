-- Who takes part in which program, and for which account: one row per membership. Memberships
-- without a program or contact id get a join key of their own, since equal keys would all go to
-- one task.
SELECT place.* EXCEPT (member_id),
       program.program_name, program.program_type, program.record_type_id, program.program_id AS program_key,
       person.contact_id AS matched_contact_id, person.account_id
FROM (SELECT member_id, contact_id, role, start_date, end_date, program_id FROM crm_memberships) AS place
LEFT JOIN crm_contacts AS person
  ON person.contact_id = ifnull(place.contact_id, concat('no contact ', place.member_id))
LEFT JOIN crm_programs AS program
  ON program.program_id = ifnull(place.program_id, concat('no program ', place.member_id))

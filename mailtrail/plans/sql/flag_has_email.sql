SELECT contact_id,
       coalesce(contact_email NOT IN ('', '0'), false) AS has_email,
       coalesce(contact_email NOT IN ('', '0', 'NOT FOUND'), false) AS is_resolved
FROM contacts

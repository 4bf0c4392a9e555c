-- Merging into an empty object drops the null fields.
SELECT doc_id,
    json_merge_patch('{}', json_object(
        'name', name, 'age', age, 'email', email, 'password', password, 'city', city,
        'sent_at', strftime(timezone('UTC', sent_at), '%Y-%m-%d %H:%M:%S.%f')
    ))::VARCHAR AS value
FROM stored_users

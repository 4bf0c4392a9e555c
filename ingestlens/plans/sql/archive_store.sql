SELECT *, timezone('UTC', created_at)::DATE AS stored_on FROM stored_users

select id, delivery_id, received_at, created_at, account_id, content from first_posts

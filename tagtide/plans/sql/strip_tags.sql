select delivery_id, regexp_replace(content, '<[^<]+?>', '', 'g') as text from statuses

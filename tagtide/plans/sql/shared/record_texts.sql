select *, regexp_replace(content, '<[^<]+?>', '', 'g') as text from records

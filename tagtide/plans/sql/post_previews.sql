select id, left(if(content <> '', text, '[No text]'), 200) || '...' as preview from posts

select * replace (if(content <> '', text, '[No text]') as text) from raw_v2 where body is not null

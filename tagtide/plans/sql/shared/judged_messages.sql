select *,
    case when msg_value is null or octet_length(msg_value) = 0 then 'empty'
        when utf8 is null then 'not_utf8'
        when body is null then 'not_object'
        when payload = 'bad' then 'unknown_shape'
        when "user" is null then 'no_user'
        when content is null then 'no_content'
        when hashtags_csv is null then 'no_hashtag_list'
        when posted_at is null then 'bad_time'
    end as reason
from times_of_unified

-- The first delivery of each post.
select * from deliveries
qualify row_number() over (partition by id order by delivery_id) = 1

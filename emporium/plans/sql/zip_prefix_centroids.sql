-- One point per zip prefix with usual city and state.
-- DuckDB over the raw tables registered as views under their own names.
with g as (select distinct * from geolocation), p as (select lpad(geolocation_zip_code_prefix, 5, '0') as zip_prefix, geolocation_lat as lat, geolocation_lng as lng, regexp_replace(trim(strip_accents(lower(geolocation_city)), ' 	
'), '\s+', ' ', 'g') as city, geolocation_state as state from g where geolocation_lat between -35 and 6 and geolocation_lng between -75 and -30), c as (select zip_prefix, city, row_number() over (partition by zip_prefix order by count(*) desc, city) as rn from p group by 1, 2), s as (select zip_prefix, state, row_number() over (partition by zip_prefix order by count(*) desc, state) as rn from p group by 1, 2) select p.zip_prefix, count(*) as points, avg(lat) as lat, avg(lng) as lng, any_value(c.city) as city, any_value(s.state) as state from p left join c on p.zip_prefix = c.zip_prefix and c.rn = 1 left join s on p.zip_prefix = s.zip_prefix and s.rn = 1 group by 1

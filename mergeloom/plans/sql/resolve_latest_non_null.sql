-- Per slug, each field's value from the newest update where it is not null.
WITH ranked AS (
    SELECT *, (updated_at IS NOT NULL) AS timed FROM feed3_records WHERE profile_slug IS NOT NULL
)
SELECT profile_slug,
       arg_max(full_name, (timed, updated_at, record_id)) FILTER (WHERE full_name IS NOT NULL) AS full_name,
       arg_max(headline, (timed, updated_at, record_id)) FILTER (WHERE headline IS NOT NULL) AS headline,
       arg_max(city, (timed, updated_at, record_id)) FILTER (WHERE city IS NOT NULL) AS city,
       arg_max(country_code, (timed, updated_at, record_id)) FILTER (WHERE country_code IS NOT NULL) AS country_code,
       arg_max(connections, (timed, updated_at, record_id)) FILTER (WHERE connections IS NOT NULL) AS connections,
       arg_max(followers, (timed, updated_at, record_id)) FILTER (WHERE followers IS NOT NULL) AS followers,
       timezone('UTC', max(updated_at)) AS updated_at,
       arg_max(is_deleted, (timed, updated_at, record_id)) AS is_deleted
FROM ranked GROUP BY profile_slug

-- Each capture with the entry in force that decides it, for plainly spelled URLs and patterns.
WITH changes AS (
    SELECT list_name, pattern, action, expires_at,
           coalesce(effective_at, '-infinity') AS valid_from
    FROM url_lists
    QUALIFY row_number() OVER (
        PARTITION BY list_name, pattern, effective_at
        ORDER BY list_position(['block', 'allow', 'remove'], action), expires_at DESC NULLS FIRST
    ) = 1
), intervals AS (
    SELECT *, split_part(pattern, '/', 1) AS host, pattern[length(host) + 1:] AS path,
           least(expires_at, lead(valid_from, 1, 'infinity') OVER (
               PARTITION BY list_name, pattern ORDER BY valid_from
           )) AS valid_to
    FROM changes
)
SELECT page_id, url, fetched_at, action IS DISTINCT FROM 'block' AS kept, action, list_name, pattern
FROM captures
LEFT JOIN intervals
    ON action <> 'remove' AND valid_from <= fetched_at AND fetched_at < valid_to
    AND ends_with('.' || split_part(url, '/', 3), '.' || host)
    AND starts_with(regexp_extract(url, '//[^/]*(.*)', 1) || '/', path || '/')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(host) DESC, length(path) DESC, action DESC, list_name DESC
) = 1

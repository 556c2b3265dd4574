WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, rules.verdict,
        CASE WHEN rule IS NULL THEN nullif(regexp_extract('.' || page.host,
            '\.((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org))$', 1), '')
        END AS blocked_host
    FROM addresses AS page
    LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(blocked_host IS NULL, 'allow', 'block')) AS verdict, blocked_host
FROM ruled

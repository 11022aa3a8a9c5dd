WITH sites (verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), fitted AS (
    SELECT page_id, host, path,
        arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS site_verdict,
        list_max(list_intersect(regexp_split_to_array(host, '[^a-z0-9]+'),
            ['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'porn', 'xxx', 'ads', 'adserver'])) AS word
    FROM addresses LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule, coalesce(site_verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, word, NULL) AS spam_word
FROM fitted

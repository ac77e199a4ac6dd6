WITH addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
fits AS (
    SELECT addresses.*, rules.host || rules.path AS rule, rules.verdict,
           string_split(regexp_replace(regexp_replace(addresses.host, '.*@', ''), '\.?(:[0-9]*)?$', ''), '.') AS labels
    FROM addresses
    LEFT JOIN rules ON ends_with('.' || addresses.host, '.' || rules.host) AND starts_with(addresses.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
marked AS (
    SELECT *, list_max([n FOR n IN range(1, len(labels) + 1) IF list_has_any(
               regexp_split_to_array(labels[n], '[-_0-9]'),
               ['ads', 'adserver', 'adult', 'bet', 'bets', 'betting', 'casino', 'escort', 'gambling', 'pills', 'poker',
                'porn', 'slots', 'spam', 'viagra', 'warez', 'xxx'])]) AS unwanted_label
    FROM fits
)
SELECT page_id, host, path, rule, coalesce(verdict, IF(unwanted_label IS NULL, 'allow', 'block')) AS verdict,
       IF(unwanted_label IS NULL, NULL, array_to_string(labels[unwanted_label:], '.')) AS listed
FROM marked

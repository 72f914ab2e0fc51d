WITH sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, regex) AS (
    VALUES ('^casino^', '(^|[^a-z0-9])casino([^a-z0-9]|$)'),
           ('^porn^', '(^|[^a-z0-9])porn([^a-z0-9]|$)'),
           ('^xxx^', '(^|[^a-z0-9])xxx([^a-z0-9]|$)'),
           ('||adult^', '^([^/?]*\.)?adult([^a-z0-9]|$)'),
           ('||ads^', '^([^/?]*\.)?ads([^a-z0-9]|$)'),
           ('||spam^', '^([^/?]*\.)?spam([^a-z0-9]|$)'),
           ('/wp-login.php', '/wp-login\.php'),
           ('/cart/*^checkout^', '/cart/.*[^a-z0-9]checkout([^a-z0-9]|$)'),
           ('^sessionid=', '(^|[^a-z0-9])sessionid='),
           ('.exe|', '\.exe$')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
), matched AS (
    SELECT *,
           (SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS by_site,
           (SELECT max({'size': length(pattern), 'pattern': pattern}) FROM patterns
            WHERE regexp_matches(address, regex, 'is')) AS by_pattern
    FROM urls
)
SELECT page_id, host, path, by_site.rule AS rule,
       coalesce(by_site.verdict, if(by_pattern.pattern IS NULL, 'allow', 'block')) AS verdict,
       coalesce('||' || by_site.rule, by_pattern.pattern) AS pattern
FROM matched

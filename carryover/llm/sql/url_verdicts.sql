WITH sites(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'poker', 'bets', 'pills', 'viagra', 'porn', 'xxx']) AS anywhere(word)
    UNION ALL
    SELECT '||' || word || '^', '^([^/?]*\.)?' || word || '([^a-z0-9]|$)'
    FROM unnest(['adult', 'spam', 'ads']) AS in_host(word)
), split AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages
), parsed AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path, lower(part.host || part.path || part.query) AS address
    FROM split
), matched AS (
    SELECT *,
           (SELECT arg_max({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)) AS site,
           (SELECT max(pattern) FROM patterns WHERE regexp_matches(address, regex)) AS blocking
    FROM parsed p
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, if(blocking IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, blocking, NULL) AS pattern
FROM matched

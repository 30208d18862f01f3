WITH sites(site, prefix, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
), patterns(pattern, expression) AS (
    VALUES
        ('^casino^', '(^|[^a-z0-9])casino([^a-z0-9]|$)'),
        ('^bets^', '(^|[^a-z0-9])bets([^a-z0-9]|$)'),
        ('^betting^', '(^|[^a-z0-9])betting([^a-z0-9]|$)'),
        ('||adult^', '^://([^/?#]*\.)?adult([^a-z0-9]|$)'),
        ('^porn^', '(^|[^a-z0-9])porn([^a-z0-9]|$)'),
        ('^xxx^', '(^|[^a-z0-9])xxx([^a-z0-9]|$)'),
        ('^cheap^*pills^', '(^|[^a-z0-9])cheap[^a-z0-9].*pills([^a-z0-9]|$)'),
        ('||spam^', '^://([^/?#]*\.)?spam([^a-z0-9]|$)'),
        ('||ads^', '^://([^/?#]*\.)?ads([^a-z0-9]|$)'),
        ('/ads/', '/ads/'),
        ('/banner/*/click^', '/banner/.*/click([^a-z0-9]|$)'),
        ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'),
        ('.exe|', '\.exe$')
), parts AS (
    SELECT
        page_id,
        regexp_replace(coalesce(url, ''), '(?s)^.*?://', '://') AS subject,
        regexp_extract(url, '://([^/?#]*)', 1) AS text,
        ${llm.lower_text} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), fitted AS (
    SELECT
        *,
        (
            SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS best,
        (
            SELECT arg_max(pattern, (length(pattern), pattern))
            FROM patterns
            WHERE regexp_matches(subject, expression, 'is')
        ) AS blocked_by
    FROM parts
)
SELECT
    page_id,
    host,
    path,
    best.rule AS rule,
    coalesce(best.verdict, if(blocked_by IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, blocked_by, NULL) AS pattern
FROM fitted

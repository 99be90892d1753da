-- Patterns stand in for a parser. They hold for the sources' own markup, not for any HTML.
WITH visible AS (
    SELECT page_id, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '<!>', 'g') AS page
    FROM rating_pages
    WHERE html IS NOT NULL
), parts AS (
    SELECT page_id, page,
        regexp_replace(page, '(?i)<(a|span)\b[^>]*>[^<]*</(a|span)>', '<!>', 'g') AS childless,
        regexp_extract(page, '(?is)<div class="power-page">(.*?)(</div></div>|$)', 1) AS container
    FROM visible
), encoded AS (
    SELECT page_id, 'cell' AS selector, flatten([
        string_split(cell, '<!>')
        FOR cell IN regexp_extract_all(childless, '(?i)<td\b[^>]*>((?:[^<]|<!>)*)', 1)
    ]) AS texts
    FROM parts
    UNION ALL
    SELECT page_id, 'link', regexp_extract_all(page, '(?i)<td\b[^>]*><a\b[^>]*>([^<]*)', 1)
    FROM parts
    UNION ALL
    SELECT page_id, 'block', regexp_split_to_array(
        regexp_extract(container, '(?is)</pre>\s*<pre>(.*?)(</pre>|$)', 1), '<[^>]*>'
    )
    FROM parts
    UNION ALL
    SELECT page_id, 'font', regexp_extract_all(container, '(?i)<font\b[^>]*>([^<]*)', 1)
    FROM parts
)
SELECT page_id, selector,
    [
        piece.replace('&nbsp;', chr(160)).replace('&#39;', '''').replace('&eacute;', 'é')
            .replace('&amp;', '&')
        FOR piece IN texts IF piece <> ''
    ] AS tokens,
    len(tokens) AS n_tokens
FROM encoded

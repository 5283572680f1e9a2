WITH RECURSIVE cleaned AS (
    SELECT eoi_id, lower(regexp_replace(occupation, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS label
    FROM eoi_records
), counted AS (
    SELECT label, count(DISTINCT eoi_id) AS eoi_count
    FROM cleaned
    WHERE regexp_matches(label, '(?s)^[0-9]{6} .')
    GROUP BY label
), traits AS (
    SELECT label, unnest(['code ' || label[:6], 'title ' || label[8:]]) AS trait FROM counted
), reach(label, relative) AS (
    SELECT label, label FROM counted
    UNION
    SELECT reach.label, other.label
    FROM reach JOIN traits AS own ON own.label = reach.relative JOIN traits AS other ON other.trait = own.trait
)
SELECT label, min(relative) AS family, count(*) AS family_size, eoi_count
FROM reach JOIN counted USING (label)
GROUP BY label, eoi_count

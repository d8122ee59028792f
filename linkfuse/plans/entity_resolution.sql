-- Resolved linked entities of the three feeds, written relationally for DuckDB:
-- full outer joins for linking, candidates unnested to rows, votes by GROUP BY
-- and picks by ranking.  One row per entity with its evidence and golden values.
WITH
f AS (
    SELECT row_number() OVER () AS fid, domain, name, categories AS category, phone,
           country_name AS country, region_name AS region
    FROM social_profiles
    WHERE domain IS NOT NULL AND regexp_full_match(domain, '(?:(?:(?:xn--|_)[a-z0-9-]{0,61}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{0,60}[a-z0-9])?)\.)*(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}\.[a-z]{2,})')
),
g_all AS (
    SELECT row_number() OVER () AS gid, domain, name, category, phone,
           country_name AS country, region_name AS region
    FROM place_listings
    WHERE domain IS NOT NULL AND regexp_full_match(domain, '(?:(?:(?:xn--|_)[a-z0-9-]{0,61}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{0,60}[a-z0-9])?)\.)*(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}\.[a-z]{2,})')
),
g_count AS (SELECT domain, count(*) AS n FROM g_all GROUP BY domain),
g_once AS (SELECT g_all.* FROM g_all JOIN g_count USING (domain) WHERE n = 1),
g_shared AS (SELECT g_all.* FROM g_all JOIN g_count USING (domain) WHERE n > 1),
w AS (
    SELECT row_number() OVER () AS wid, root_domain AS domain,
           CASE WHEN legal_name IS NOT NULL AND legal_name <> '' THEN legal_name ELSE site_name END AS name,
           s_category AS category, phone, main_country AS country, main_region AS region
    FROM site_profiles
    WHERE root_domain IS NOT NULL AND regexp_full_match(root_domain, '(?:(?:(?:xn--|_)[a-z0-9-]{0,61}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{0,60}[a-z0-9])?)\.)*(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}\.[a-z]{2,})')
),
fg AS (
    SELECT coalesce(f.domain, g_once.domain) AS domain, f.fid, g_once.gid
    FROM f FULL OUTER JOIN g_once ON f.domain = g_once.domain
),
linked AS (
    SELECT coalesce(fg.domain, w.domain) AS domain, fg.fid, fg.gid, w.wid
    FROM fg FULL OUTER JOIN w ON fg.domain = w.domain
    UNION ALL
    SELECT domain, NULL, gid, NULL FROM g_shared
),
ent AS (SELECT row_number() OVER () AS eid, * FROM linked),
cand AS (
    SELECT eid, 'name' AS attr, 1 AS pos, f.name AS val FROM ent JOIN f USING (fid) WHERE f.name IS NOT NULL
    UNION ALL SELECT eid, 'name', 2, g.name FROM ent JOIN g_all g USING (gid) WHERE g.name IS NOT NULL
    UNION ALL SELECT eid, 'name', 3, w.name FROM ent JOIN w USING (wid) WHERE w.name IS NOT NULL
    UNION ALL SELECT eid, 'category', 1, f.category FROM ent JOIN f USING (fid) WHERE f.category IS NOT NULL
    UNION ALL SELECT eid, 'category', 2, g.category FROM ent JOIN g_all g USING (gid) WHERE g.category IS NOT NULL
    UNION ALL SELECT eid, 'category', 3, w.category FROM ent JOIN w USING (wid) WHERE w.category IS NOT NULL
    UNION ALL SELECT eid, 'phone', 1, g.phone FROM ent JOIN g_all g USING (gid) WHERE g.phone IS NOT NULL
    UNION ALL SELECT eid, 'phone', 2, f.phone FROM ent JOIN f USING (fid) WHERE f.phone IS NOT NULL
    UNION ALL SELECT eid, 'phone', 3, w.phone FROM ent JOIN w USING (wid) WHERE w.phone IS NOT NULL
),
loc AS (
    SELECT eid, 1 AS pos, w.country, w.region FROM ent JOIN w USING (wid)
        WHERE w.country IS NOT NULL AND w.region IS NOT NULL
    UNION ALL SELECT eid, 2, g.country, g.region FROM ent JOIN g_all g USING (gid)
        WHERE g.country IS NOT NULL AND g.region IS NOT NULL
    UNION ALL SELECT eid, 3, f.country, f.region FROM ent JOIN f USING (fid)
        WHERE f.country IS NOT NULL AND f.region IS NOT NULL
),
-- Comparison keys, one row per voting candidate (or category token).
name_keyed AS (
    SELECT eid, pos AS ord, val, array_to_string(list_transform(key_list, lambda x: 'w' || x), ',') AS k
    FROM (
        SELECT eid, pos, val, list_sort(list_distinct(list_filter(
            list_transform(
                CASE WHEN val = '' THEN ['']
                     WHEN rtrim(val, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(val, ' '), ' ') END,
                lambda x: lower(regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))),
            lambda x: x NOT IN ('ltd', 'limited', 'and', 'inc', 'incorporation', 'company', 'co', 'gmbh')))) AS key_list
        FROM cand WHERE attr = 'name'
    ) WHERE len(key_list) > 0
),
phone_keyed AS (
    SELECT eid, pos AS ord, val, regexp_replace(val, '[^0-9]', '', 'g') AS k
    FROM cand WHERE attr = 'phone' AND regexp_replace(val, '[^0-9]', '', 'g') <> ''
),
cat_split AS (
    SELECT eid, pos, val,
           CASE WHEN val = '' THEN ['']
                WHEN rtrim(val, '|') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(val, '|'), '|') END AS toks
    FROM cand WHERE attr = 'category'
),
cat_tokens AS (
    SELECT eid, pos, unnest(toks) AS tok, generate_subscripts(toks, 1) AS ti FROM cat_split
),
cat_first AS (
    SELECT eid, pos, tok, min(ti) AS ti FROM cat_tokens GROUP BY eid, pos, tok
),
cat_keyed AS (
    SELECT eid, pos * 1000000 + ti AS ord, tok AS val,
           regexp_replace(lower(tok), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k
    FROM cat_first
    WHERE regexp_replace(lower(tok), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
loc_keyed AS (
    SELECT eid, pos AS ord, country, region,
           regexp_replace(lower(country), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k
    FROM loc
    WHERE regexp_replace(lower(country), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
keyed AS (
    SELECT 'name' AS attr, eid, ord, val, k FROM name_keyed
    UNION ALL SELECT 'phone', eid, ord, val, k FROM phone_keyed
    UNION ALL SELECT 'category', eid, ord, val, k FROM cat_keyed
    UNION ALL SELECT 'location', eid, ord, NULL, k FROM loc_keyed
),
-- The agreeing group: largest, ties to the earliest first member; size >= 2.
votes AS (
    SELECT attr, eid, k, count(*) AS cnt, min(ord) AS first_ord FROM keyed GROUP BY attr, eid, k
),
winner AS (
    SELECT attr, eid, k, cnt FROM (
        SELECT *, row_number() OVER (PARTITION BY attr, eid ORDER BY cnt DESC, first_ord) AS rn FROM votes
    ) WHERE rn = 1 AND cnt >= 2
),
picked AS (
    SELECT attr, eid, val, ord FROM (
        SELECT keyed.attr, keyed.eid, keyed.val, keyed.ord,
               row_number() OVER (PARTITION BY keyed.attr, keyed.eid
                                  ORDER BY CASE WHEN keyed.attr = 'location' THEN 0 ELSE length(keyed.val) END DESC,
                                           keyed.ord) AS rn
        FROM keyed JOIN winner ON keyed.attr = winner.attr AND keyed.eid = winner.eid AND keyed.k = winner.k
    ) WHERE rn = 1
),
str_stats AS (
    SELECT attr, eid, count(*) FILTER (WHERE val <> '') AS defined, arg_min(val, pos) AS first_val
    FROM cand GROUP BY attr, eid
),
loc_stats AS (
    SELECT eid, count(*) FILTER (WHERE country <> '' AND region <> '') AS defined,
           arg_min(country, pos) AS first_country, arg_min(region, pos) AS first_region,
           arg_max(country, pos) AS last_country, arg_max(region, pos) AS last_region
    FROM loc GROUP BY eid
),
loc_pick AS (
    SELECT picked.eid, loc.country, loc.region
    FROM picked JOIN loc ON picked.eid = loc.eid AND picked.ord = loc.pos
    WHERE picked.attr = 'location'
),
defined_lists AS (
    SELECT eid,
           list(val ORDER BY pos) FILTER (WHERE attr = 'name' AND val <> '') AS defined_names,
           list(val ORDER BY pos) FILTER (WHERE attr = 'phone' AND val <> '') AS defined_phones
    FROM cand GROUP BY eid
),
resolved AS (
    SELECT
        ent.eid,
        ent.domain,
        ent.fid IS NOT NULL AS has_f,
        ent.gid IS NOT NULL AS has_g,
        ent.wid IS NOT NULL AS has_w,
        CAST((ent.fid IS NOT NULL)::INT + (ent.gid IS NOT NULL)::INT + (ent.wid IS NOT NULL)::INT AS INTEGER) AS sources,
        coalesce(np.val, ns.first_val, '') AS name,
        CAST(coalesce(ns.defined, 0) AS INTEGER) AS name_defined,
        CAST(coalesce(nw.cnt, 0) AS INTEGER) AS name_similarity,
        coalesce(cp.val, cs.first_val, '') AS category,
        CAST(coalesce(cs.defined, 0) AS INTEGER) AS category_defined,
        CAST(coalesce(cw.cnt, 0) AS INTEGER) AS category_similarity,
        coalesce(pp.val, ps.first_val, '') AS phone,
        CAST(coalesce(ps.defined, 0) AS INTEGER) AS phone_defined,
        CAST(coalesce(pw.cnt, 0) AS INTEGER) AS phone_similarity,
        CASE WHEN lw.cnt IS NOT NULL THEN lp.country
             WHEN ls.defined = 1 THEN ls.first_country
             WHEN ls.defined > 1 THEN ls.last_country
             ELSE '' END AS country,
        CASE WHEN lw.cnt IS NOT NULL THEN lp.region
             WHEN ls.defined = 1 THEN ls.first_region
             WHEN ls.defined > 1 THEN ls.last_region
             ELSE '' END AS region,
        CAST(coalesce(ls.defined, 0) AS INTEGER) AS location_defined,
        CAST(coalesce(lw.cnt, 0) AS INTEGER) AS location_similarity,
        coalesce(dl.defined_names, []::VARCHAR[]) AS defined_names,
        coalesce(dl.defined_phones, []::VARCHAR[]) AS defined_phones
    FROM ent
    LEFT JOIN str_stats ns ON ns.eid = ent.eid AND ns.attr = 'name'
    LEFT JOIN winner nw ON nw.eid = ent.eid AND nw.attr = 'name'
    LEFT JOIN picked np ON np.eid = ent.eid AND np.attr = 'name'
    LEFT JOIN str_stats cs ON cs.eid = ent.eid AND cs.attr = 'category'
    LEFT JOIN winner cw ON cw.eid = ent.eid AND cw.attr = 'category'
    LEFT JOIN picked cp ON cp.eid = ent.eid AND cp.attr = 'category'
    LEFT JOIN str_stats ps ON ps.eid = ent.eid AND ps.attr = 'phone'
    LEFT JOIN winner pw ON pw.eid = ent.eid AND pw.attr = 'phone'
    LEFT JOIN picked pp ON pp.eid = ent.eid AND pp.attr = 'phone'
    LEFT JOIN loc_stats ls ON ls.eid = ent.eid
    LEFT JOIN winner lw ON lw.eid = ent.eid AND lw.attr = 'location'
    LEFT JOIN loc_pick lp ON lp.eid = ent.eid
    LEFT JOIN defined_lists dl ON dl.eid = ent.eid
)
SELECT *,
       CAST(10 * sources + name_defined + 2 * name_similarity + category_defined + 2 * category_similarity
            + phone_defined + 2 * phone_similarity + location_defined + 2 * location_similarity AS INTEGER) AS score
FROM resolved

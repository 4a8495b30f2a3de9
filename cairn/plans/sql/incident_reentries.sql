-- Cases entered more than once: descriptions of one project and day that share 80% of their word triples, in groups.
WITH RECURSIVE cases AS (
  SELECT case_id, project.id AS project_id, occurred, published,
         list_filter(regexp_split_to_array(lower(description), '\s+'), lambda w: w <> '') AS words
  FROM incidents QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY extracted_at DESC, status) = 1
), t AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(len(words) - 1, 2)), lambda k: array_to_string(words[k:k + 2], ' '))) AS triples
  FROM cases WHERE len(words) > 0
), links AS (
  SELECT a.case_id AS a, b.case_id AS b FROM t a JOIN t b
  ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.occurred IS NOT DISTINCT FROM b.occurred AND a.case_id <> b.case_id
  WHERE 10 * len(list_intersect(a.triples, b.triples)) >= 8 * len(list_distinct(list_concat(a.triples, b.triples)))
), reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
groups AS (SELECT a AS case_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT case_id, group_id, count(*) OVER (PARTITION BY group_id) AS cases,
       row_number() OVER (PARTITION BY group_id ORDER BY try_cast(CASE WHEN regexp_matches(published, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN published
                                                                       ELSE published || 'Z' END AS TIMESTAMPTZ) NULLS LAST, case_id) = 1 AS is_first
FROM groups JOIN cases USING (case_id)

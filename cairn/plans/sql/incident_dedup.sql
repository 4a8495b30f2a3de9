-- Safety cases collapsed on their identifying fields, first published row kept.
SELECT case_id, occurred, published, description, case_type_id, project_id, status, extracted_at FROM (
  SELECT case_id, occurred, published, description, case_type.id AS case_type_id, project.id AS project_id, status,
         extracted_at,
         row_number() OVER (PARTITION BY case_id, case_type.id, description, occurred, project.id
                            ORDER BY try_cast(CASE WHEN regexp_matches(published, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN published
                                                    ELSE published || 'Z' END AS TIMESTAMPTZ) NULLS LAST,
                                     case_id, extracted_at DESC) AS rn
  FROM incidents) WHERE rn = 1

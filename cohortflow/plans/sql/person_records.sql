WITH RECURSIVE {{identities}}, {{registrations}},
person AS (
    SELECT cluster_id AS person_id, list(id ORDER BY id) AS student_ids FROM clusters GROUP BY cluster_id
),
by_term AS (
    SELECT c.cluster_id AS person_id, r.eff_term, count(*) AS n, count(DISTINCT c.id) AS ids
    FROM registered r JOIN clusters c ON c.id = rtrim(r.student_id) GROUP BY ALL
),
classes AS (
    SELECT person_id, sum(n)::BIGINT AS registrations, min(eff_term) AS first_term, max(eff_term) AS last_term,
           count(*) FILTER (ids > 1) AS shared_terms
    FROM by_term GROUP BY person_id
),
award AS (
    SELECT c.cluster_id AS person_id, count(*) AS awards
    FROM (SELECT DISTINCT * FROM objectives WHERE trim(grad_term) <> '') o JOIN clusters c ON c.id = rtrim(o.student_id)
    GROUP BY ALL
),
latest AS (
    SELECT c.cluster_id AS person_id, t.gpa AS latest_gpa
    FROM student_terms t JOIN clusters c ON c.id = rtrim(t.student_id) WHERE t.gpa > 0
    QUALIFY row_number() OVER (PARTITION BY c.cluster_id ORDER BY t.term DESC, t.gpa DESC) = 1
)
SELECT p.person_id, p.student_ids, coalesce(r.records, 0) AS records, coalesce(c.registrations, 0) AS registrations,
       c.first_term, c.last_term, coalesce(c.shared_terms, 0) AS shared_terms, coalesce(a.awards, 0) AS awards, l.latest_gpa
FROM person p LEFT JOIN recs r ON r.cluster_id = p.person_id LEFT JOIN classes c USING (person_id)
LEFT JOIN award a USING (person_id) LEFT JOIN latest l USING (person_id)

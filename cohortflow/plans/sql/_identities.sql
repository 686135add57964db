-- Shared identity clusters: every student ID with the least ID of its person.
edges AS (
    SELECT rtrim(s.student_id) AS a, rtrim(p.prev) AS b
    FROM students s, LATERAL (SELECT unnest(s.prev_ids) AS prev) p
    WHERE s.student_id IS NOT NULL AND trim(s.student_id) <> '' AND p.prev IS NOT NULL AND trim(p.prev) <> ''
),
links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
ids AS (
    SELECT rtrim(student_id) AS id FROM students WHERE student_id IS NOT NULL AND trim(student_id) <> ''
    UNION SELECT a FROM links
),
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
),
clusters AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM clusters GROUP BY cluster_id),
recs AS (
    SELECT c.cluster_id, count(*) AS records
    FROM students s JOIN clusters c ON c.id = rtrim(s.student_id) GROUP BY c.cluster_id
)

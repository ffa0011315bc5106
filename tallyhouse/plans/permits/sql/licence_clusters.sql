WITH RECURSIVE claims AS (
    SELECT licence, works_code FROM {{licence_code_pairs}} WHERE licence NOT IN ('', '无') AND works_code <> ''
), reached AS (
    SELECT licence, licence AS other FROM claims
    UNION
    SELECT r.licence, b.licence
    FROM reached r JOIN claims a ON a.licence = r.other JOIN claims b ON b.works_code = a.works_code
), members AS (
    SELECT licence, min(other) AS cluster_id FROM reached GROUP BY licence
), sizes AS (
    SELECT cluster_id, count(DISTINCT licence) AS licence_count, count(DISTINCT works_code) AS code_count
    FROM members JOIN claims USING (licence)
    GROUP BY cluster_id
)
SELECT licence, cluster_id, licence_count, code_count, licence_count > 1 OR code_count > 1 AS needs_review
FROM members JOIN sizes USING (cluster_id)

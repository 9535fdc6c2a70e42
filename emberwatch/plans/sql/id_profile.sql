WITH ids AS (SELECT employee_id, count(*) AS copies FROM workforce_raw GROUP BY ALL)
SELECT coalesce(sum(copies), 0)::BIGINT AS total_ids,
       coalesce(sum(copies) FILTER (employee_id IS NULL), 0)::BIGINT AS missing_ids,
       count(employee_id) AS unique_ids,
       count(*) FILTER (copies > 1) AS repeated_keys,
       min(length(employee_id))::INT AS min_len,
       max(length(employee_id))::INT AS max_len,
       coalesce(sum(copies) FILTER (NOT regexp_full_match(employee_id, 'EMP[0-9]+')), 0)::BIGINT
           AS non_conforming_ids
FROM ids

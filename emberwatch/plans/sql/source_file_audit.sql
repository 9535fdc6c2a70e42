WITH lines AS (
    SELECT file_name, regexp_replace(line_text, '\r\z', '') AS line,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM source_lines
), ids AS (
    SELECT *, NOT is_header AND line <> '' AS is_record,
           if(is_header, NULL, nullif(replace(split_part(line, ',', 1), '"', ''), '')) AS id
    FROM lines
)
SELECT file_name,
       bool_or(is_header AND lower(translate(line, ' "' || chr(65279), '_')) =
           'employee_id,date_of_joining,gender,company_type,wfh_setup_available,designation,'
           || 'resource_allocation,mental_fatigue_score,burn_rate') AS header_ok,
       count(*) FILTER (is_record) AS records,
       count(*) FILTER (is_record AND id IS NULL) AS missing_ids,
       count(DISTINCT id) AS unique_ids,
       min(length(id))::INT AS min_len,
       max(length(id))::INT AS max_len,
       count(*) FILTER (NOT regexp_full_match(id, 'EMP[0-9]+')) AS non_conforming_ids,
       count(*) FILTER (starts_with(id, 'fffe')) AS legacy_ids
FROM ids
GROUP BY file_name

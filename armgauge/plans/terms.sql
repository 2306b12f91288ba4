-- Definitions shared by the SQL statements of the queries, in DuckDB's dialect.
WITH RECURSIVE

-- Delivered files. DuckDB's parser also takes NaN, Infinity and trailing commas, which JSON lacks.
named_files AS (
    SELECT *,
        regexp_extract(file_path, '^(.*)/', 1) AS folder,
        string_split(file_path, '/')[-1] AS name,
        CASE WHEN name GLOB 'learners*.json' THEN 'learners'
             WHEN name GLOB 'logs*.json' THEN 'logs'
             WHEN name = 'outcomes.csv' THEN 'outcomes'
             WHEN name GLOB 'app_structure*.json' THEN 'app_structure' END AS input_name,
        if(input_name = 'logs' AND starts_with(content, chr(65279)), content[2:], content) AS body
    FROM export_files
),
parsed_files AS (
    SELECT *,
        CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) THEN body END AS document
    FROM named_files
),
split_files AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
             WHEN input_name = 'app_structure' THEN [document::JSON] END AS elements
    FROM parsed_files
),
vetted_files AS (
    SELECT file_path, folder, input_name, delivered_at, content, elements,
        CASE WHEN input_name IS NULL THEN 'ignored'
             WHEN content = '' THEN 'malformed'
             WHEN input_name = 'outcomes' THEN 'ok'
             WHEN document IS NULL THEN 'malformed'
             WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN 'ok'
             ELSE 'wrong_shape' END AS status
    FROM split_files
),
json_records AS (
    SELECT file_path, folder, input_name, delivered_at,
        unnest(elements) AS record, generate_subscripts(elements, 1) AS record_no
    FROM vetted_files WHERE status = 'ok'
),
file_learners AS (
    SELECT *, record ->> '_id' AS _id, record ->> 'recommendation_method' AS recommendation_method,
        (record -> 'selected')::VARCHAR AS selected,
        (record -> 'launch_count')::VARCHAR AS launch_count
    FROM json_records WHERE input_name = 'learners'
),
file_logs AS (
    SELECT *, record ->> 'learner_id' AS learner_id, record ->> 'activity_id' AS activity_id,
        (record -> 'value')::VARCHAR AS value
    FROM json_records WHERE input_name = 'logs'
),
csv_lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_path, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS lines
        FROM vetted_files WHERE input_name = 'outcomes'
    )
),
csv_rows AS (
    SELECT file_path, line_no,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(',' || line, ',(("[^"]*"|[^",])*)', 1)] AS fields
    FROM csv_lines
),
file_outcomes AS (
    SELECT r.file_path,
        r.fields[list_position(h.fields, 'Outcome ID')] AS outcome_id,
        r.fields[list_position(h.fields, 'Outcome_ID')] AS outcome_id_2,
        r.fields[list_position(h.fields, 'OutcomeID')] AS outcome_id_3,
        r.fields[list_position(h.fields, 'Outcome')] AS outcome,
        r.fields[list_position(h.fields, 'Parent')] AS parent,
        r.fields[list_position(h.fields, 'Promotes')] AS promotes,
        r.fields[list_position(h.fields, 'Assesses')] AS assesses
    FROM csv_rows r JOIN csv_rows h ON h.file_path = r.file_path AND h.line_no = 1
    WHERE r.line_no > 1
),
readable_inputs AS (
    SELECT input_name FROM vetted_files WHERE folder = 'export' AND input_name IS NOT NULL
    GROUP BY input_name HAVING bool_and(status = 'ok')
),
import_verdict AS (
    SELECT (SELECT count(*) = 4 FROM readable_inputs)
        AND (SELECT count(_id) = count(DISTINCT _id) FROM file_learners WHERE folder = 'export')
        AS accepted
),

-- Loosely typed values: what each JSON text that occurs anywhere stands for.
json_texts AS (
    SELECT value AS text FROM learner_logs
    UNION SELECT unnest([selected, launch_count]) FROM learners
    UNION SELECT selected FROM learner_updates
    UNION SELECT unnest([selected, launch_count]) FROM file_learners
    UNION SELECT value FROM file_logs
),
json_documents AS (
    SELECT text,
        CASE WHEN json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) THEN text END AS document
    FROM json_texts
),
json_readings AS (
    SELECT text,
        CASE WHEN text IS NULL OR json_type(document) = 'NULL' THEN 'none'
             WHEN document IS NULL THEN 'invalid'
             WHEN json_type(document) = 'VARCHAR' THEN 'string'
             WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(json_type(document)) END AS kind,
        document ->> '$' AS content
    FROM json_documents
),
meanings AS (
    SELECT text, kind, content, TRY_CAST(content AS DOUBLE) AS number,
        coalesce(
            CASE WHEN kind = 'boolean' THEN (content = 'true')::BIGINT
                 WHEN regexp_full_match(content, ' *[+-]?[0-9]+ *') THEN TRY_CAST(content AS BIGINT)
                 WHEN regexp_full_match(
                     content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                 ) THEN TRY_CAST(trunc(number) AS BIGINT) END,
            0
        ) AS whole,
        CASE WHEN kind = 'string' AND regexp_full_match(content, '[0-9]+\.?[0-9]*|\.[0-9]+')
               OR kind = 'number' AND regexp_full_match(text, '\s*[0-9]+\s*')
               OR kind = 'number' AND (number = 0 OR number >= 1e-4 AND number < 1e16)
             THEN abs(number) END AS score
    FROM json_readings
),

-- The three inputs of the report, from the stored tables and from the export's files.
sourced_learners AS (
    SELECT l.* REPLACE (s.whole AS selected, c.whole AS launch_count)
    FROM (
        SELECT 'stored' AS source, * FROM learners
        UNION ALL BY NAME
        SELECT folder AS source, _id, recommendation_method, selected, launch_count,
            file_path, delivered_at, record_no, record
        FROM file_learners
    ) l
    JOIN meanings s ON s.text IS NOT DISTINCT FROM l.selected
    JOIN meanings c ON c.text IS NOT DISTINCT FROM l.launch_count
),
sourced_events AS (
    SELECT l.*, kind, content, number, score
    FROM (
        SELECT 'stored' AS source, * FROM learner_logs
        UNION ALL BY NAME
        SELECT folder AS source, learner_id, activity_id, value, file_path, record FROM file_logs
    ) l
    JOIN meanings ON text IS NOT DISTINCT FROM value
),
sourced_catalogue AS (
    SELECT source,
        coalesce(nullif(outcome_id, ''), nullif(outcome_id_2, ''), nullif(outcome_id_3, ''), '')
            AS outcome_id,
        outcome, parent, promotes, assesses
    FROM (
        SELECT 'stored' AS source, * FROM outcomes
        UNION ALL BY NAME
        SELECT 'export' AS source, * FROM file_outcomes WHERE file_path = 'export/outcomes.csv'
    )
),
list_entries AS (
    SELECT source, outcome_id, list,
        regexp_replace(entry, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS activity_id
    FROM (
        SELECT source, outcome_id, 'assesses' AS list, unnest(string_split(assesses, ',')) AS entry
        FROM sourced_catalogue
        UNION ALL
        SELECT source, outcome_id, 'promotes', unnest(string_split(promotes, ','))
        FROM sourced_catalogue
    )
    WHERE activity_id <> ''
),
sourced_assessments AS (
    SELECT DISTINCT source, outcome_id, activity_id FROM list_entries WHERE list = 'assesses'
),
sourced_totals AS (
    SELECT source, learner_id, recommendation_method, locale, device.platform AS platform,
        coalesce(events, 0) AS events, coalesce(launches, 0) AS launches,
        coalesce(clicks, 0) AS clicks, coalesce(scored, false) AS scored,
        coalesce(mastered, 0) AS mastered
    FROM (SELECT _id AS learner_id, * FROM sourced_learners)
    LEFT JOIN (
        SELECT source, learner_id, count(*) AS events,
            count(*) FILTER (activity_id = 'launch') AS launches,
            count(*) FILTER (activity_id = 'recommended_item_selected') AS clicks,
            bool_or(score IS NOT NULL AND activity_id IS NOT NULL) AS scored
        FROM sourced_events GROUP BY ALL
    ) USING (source, learner_id)
    LEFT JOIN (
        SELECT source, learner_id, count(DISTINCT outcome_id) AS mastered
        FROM sourced_events JOIN sourced_assessments USING (source, activity_id)
        WHERE score > 0 GROUP BY ALL
    ) USING (source, learner_id)
    WHERE selected = 0 AND recommendation_method IS NOT NULL
),
-- What each member adds to each metric; null outside the metric's base.
sourced_counts AS (
    SELECT *, nullif(launches, 0) AS retention, nullif(events, 0) AS engagement, clicks AS ctr,
        CASE WHEN scored THEN mastered END AS mastery_rate
    FROM sourced_totals
),
sourced_reports AS (
    SELECT source, recommendation_method, count(*) AS group_size,
        coalesce(avg(retention), 0) AS retention, coalesce(avg(engagement), 0) AS engagement,
        avg(ctr) AS ctr, coalesce(avg(mastery_rate), 0) AS mastery_rate
    FROM sourced_counts GROUP BY ALL
),

-- The stored tables.
clean_learners AS (
    SELECT _id, recommendation_method, selected, launch_count, created_at, locale, device
    FROM sourced_learners WHERE source = 'stored'
),
members AS (
    SELECT _id AS learner_id, recommendation_method, timezone('UTC', created_at)::DATE AS signup_day
    FROM clean_learners WHERE selected = 0 AND recommendation_method IS NOT NULL
),
log_events AS (
    SELECT * EXCLUDE (source, file_path, record),
        timezone('UTC', event_time)::DATE AS event_day,
        timezone('UTC', received_at)::DATE AS received_day,
        activity_id = 'launch' AS is_launch,
        activity_id = 'recommended_item_selected' AS is_click,
        CASE WHEN is_click AND kind = 'string' THEN nullif(content, '') END AS item_id
    FROM sourced_events WHERE source = 'stored'
),
member_events AS (SELECT * FROM log_events JOIN members USING (learner_id)),
attempts AS (
    SELECT * FROM log_events
    WHERE score IS NOT NULL AND learner_id IS NOT NULL AND activity_id IS NOT NULL
),
best AS (SELECT learner_id, activity_id, max(score) AS best_score FROM attempts GROUP BY ALL),
catalogue AS (SELECT * EXCLUDE (source) FROM sourced_catalogue WHERE source = 'stored'),
assessments AS (SELECT outcome_id, activity_id FROM sourced_assessments WHERE source = 'stored'),
promotions AS (
    SELECT DISTINCT outcome_id, activity_id FROM list_entries
    WHERE source = 'stored' AND list = 'promotes'
),
parents AS (SELECT DISTINCT outcome_id, parent FROM catalogue WHERE parent NOT IN ('', '-')),
ancestry AS (
    SELECT outcome_id, parent AS ancestor_id, 1 AS distance FROM parents
    UNION
    SELECT a.outcome_id, p.parent, distance + 1
    FROM ancestry a JOIN parents p ON p.outcome_id = a.ancestor_id
    WHERE distance < (SELECT count(*) FROM parents)
),
masteries AS (
    SELECT DISTINCT learner_id, outcome_id
    FROM attempts JOIN assessments USING (activity_id) WHERE score > 0
),
slots AS (
    SELECT unit_id, topic_no, topic.topic_id AS topic_id,
        generate_subscripts(topic.activities, 1)::INT AS activity_no,
        unnest(topic.activities, recursive := true)
    FROM (
        SELECT unit_id, generate_subscripts(topics, 1)::INT AS topic_no, unnest(topics) AS topic
        FROM app_structure
    )
),
listed AS (SELECT DISTINCT activity_id FROM slots WHERE activity_id IS NOT NULL),
member_counts AS (SELECT * EXCLUDE (source) FROM sourced_counts WHERE source = 'stored'),
metric_values AS (
    SELECT recommendation_method, metric, value FROM member_counts
    UNPIVOT (value FOR metric IN (retention, engagement, ctr, mastery_rate))
),
report AS (SELECT * EXCLUDE (source) FROM sourced_reports WHERE source = 'stored'),
arm_labels (arm, group_label, position) AS (
    VALUES ('cf', 'CF', 1), ('fixed', 'Fixed', 2), ('kb', 'KB', 3)
),
labelled_report AS (
    SELECT report.*, coalesce(group_label, recommendation_method) AS group_label
    FROM report LEFT JOIN arm_labels ON arm = lower(recommendation_method)
),
chart_rows AS (
    SELECT DISTINCT ON (group_label) group_label, * EXCLUDE (group_label)
    FROM labelled_report ORDER BY group_label, recommendation_method DESC
),
study_sessions AS (
    SELECT learner_id, session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
        count(*) AS events, count(*) FILTER (is_launch) AS launches,
        count(*) FILTER (is_click) AS clicks
    FROM (
        SELECT *,
            (count(*) FILTER (pause IS NULL OR pause > 1800000000)
                OVER (PARTITION BY learner_id ORDER BY event_time))::INT AS session_no
        FROM (
            SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                OVER (PARTITION BY learner_id ORDER BY event_time) AS pause
            FROM log_events WHERE learner_id IS NOT NULL AND event_time IS NOT NULL
        )
    )
    GROUP BY ALL
),
impressions AS (
    SELECT DISTINCT impression_id, learner_id, item_id, position, shown_at
    FROM recommendation_impressions
),
credited_clicks AS (
    SELECT c.log_id, c.learner_id, c.event_time, c.item_id, i.impression_id, i.position
    FROM (SELECT DISTINCT log_id, learner_id, value, event_time, item_id
          FROM log_events WHERE is_click) c
    LEFT JOIN impressions i ON i.learner_id = c.learner_id AND i.item_id = c.item_id
        AND epoch_us(event_time) - epoch_us(shown_at) BETWEEN 0 AND 1800000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY log_id, c.learner_id, value, event_time ORDER BY shown_at DESC, impression_id
    )
),
arm_states AS (
    SELECT learner_id, NULL::TIMESTAMPTZ AS since, recommendation_method AS arm FROM members
    UNION ALL
    SELECT learner_id, changed_at,
        CASE WHEN NOT deleted AND whole = 0 THEN recommendation_method END
    FROM learner_updates JOIN meanings ON text IS NOT DISTINCT FROM selected
    QUALIFY row_number() OVER (PARTITION BY learner_id, changed_at ORDER BY update_id DESC) = 1
),
arm_changes AS (
    SELECT * FROM arm_states
    QUALIFY arm IS DISTINCT FROM lag(arm) OVER (PARTITION BY learner_id ORDER BY since NULLS FIRST)
),
arm_periods AS (
    SELECT learner_id, (count(arm) OVER history)::INT AS period_no, arm,
        since AS valid_from, lead(since) OVER history AS valid_to
    FROM arm_changes
    WINDOW history AS (PARTITION BY learner_id ORDER BY since NULLS FIRST)
    QUALIFY arm IS NOT NULL
)

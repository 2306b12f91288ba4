WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS users
    FROM (SELECT DISTINCT learner_id, activity_id FROM member_events)
    JOIN listed USING (activity_id)
),
pairs AS (
    SELECT a.activity_id, b.activity_id AS neighbour_id, count(*) AS shared,
        count(*) / (a.users + b.users - count(*)) AS similarity
    FROM uses a JOIN uses b ON a.learner_id = b.learner_id AND a.activity_id <> b.activity_id
    GROUP BY a.activity_id, b.activity_id, a.users, b.users
)
SELECT activity_id,
    (row_number() OVER (PARTITION BY activity_id ORDER BY similarity DESC, neighbour_id))::INT
        AS place,
    neighbour_id, shared, similarity
FROM pairs QUALIFY place <= 10

-- One cleaned row per buyer; rows that contradict each other are not mixed.
WITH cleaned AS (
  SELECT user_id,
         nullif(trim(name, ' '), '') AS name,
         nullif(trim(surname, ' '), '') AS surname,
         nullif(lower(trim(email, ' ')), '') AS email
  FROM users_combined
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY email NULLS LAST, name NULLS LAST, surname NULLS LAST
  ) AS place
  FROM cleaned
),
merged AS (
  SELECT user_id, count(*) AS source_rows,
         CAST((count(DISTINCT name) > 1)::INT + (count(DISTINCT surname) > 1)::INT + (count(DISTINCT email) > 1)::INT AS INTEGER) AS conflicts,
         max(name) AS any_name, max(surname) AS any_surname, max(email) AS any_email
  FROM cleaned
  GROUP BY user_id
)
SELECT m.user_id,
       CASE WHEN conflicts > 0 THEN r.name ELSE any_name END AS name,
       CASE WHEN conflicts > 0 THEN r.surname ELSE any_surname END AS surname,
       CASE WHEN conflicts > 0 THEN r.email ELSE any_email END AS email,
       source_rows, conflicts
FROM merged m JOIN ranked r ON r.user_id = m.user_id AND r.place = 1

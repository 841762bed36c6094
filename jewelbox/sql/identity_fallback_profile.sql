SELECT store_id, count(*) AS lines, count(user_id_db) AS account_lines,
       count(*) - count(user_id_db) AS device_lines,
       (count(*) - count(user_id_db))::DOUBLE / count(*) AS device_share
FROM staged GROUP BY store_id

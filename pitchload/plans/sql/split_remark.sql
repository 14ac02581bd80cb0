SELECT remark,
       CASE WHEN semis >= 1 THEN split_part(remark, ';', 1) END AS exercise_qualifier,
       CASE WHEN semis >= 2 THEN split_part(remark, ';', 2) END AS pitch_size,
       CASE WHEN semis >= 2 THEN regexp_extract(remark, '[^;]*$', 0) END AS comment
FROM (SELECT remark, length(remark) - length(replace(remark, ';', '')) AS semis
      FROM (SELECT DISTINCT remark FROM positioning))

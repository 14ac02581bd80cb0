SELECT hr_fault, exclude_hr, CASE WHEN hr_fault = 1 THEN CAST(1 AS BIGINT) ELSE exclude_hr END AS hr_error
FROM (SELECT DISTINCT hr_fault, exclude_hr FROM positioning)

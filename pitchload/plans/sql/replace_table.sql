SELECT * FROM readiness_answers

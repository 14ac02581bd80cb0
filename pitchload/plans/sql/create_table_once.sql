SELECT * FROM rpe_answers

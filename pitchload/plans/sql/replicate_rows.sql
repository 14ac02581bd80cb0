SELECT rpe_answers.* FROM rpe_answers, range(21)
